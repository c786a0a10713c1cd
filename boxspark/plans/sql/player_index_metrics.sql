SELECT league_id, season, team, player, gscore, versatility, win_score FROM $season_metrics
