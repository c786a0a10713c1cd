SELECT league_id, season, team, player, sc_poss, nsc_poss, floor_pct FROM $season_metrics
