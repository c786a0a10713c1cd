WITH grouped AS (SELECT struct_pack(league_id, season, team) AS key, * FROM $team_games)
SELECT unnest(key), side, poss, pace, oer, efg, play_pct, ft_rate, drb_pct, orb_pct, ast_rate, tov_rate
FROM $side_metrics
