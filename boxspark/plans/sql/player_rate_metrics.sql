SELECT league_id, season, team, player, ast_pct, reb_pct, drb_pct, orb_pct, stl_pct, usage_pct, touches
FROM $season_metrics
