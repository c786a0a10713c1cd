SELECT league_id, season, team, player, produced, oer, from_team FROM $season_metrics
