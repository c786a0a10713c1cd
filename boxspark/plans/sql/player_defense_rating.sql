SELECT league_id, season, team, player, stops, der, net FROM $season_metrics
