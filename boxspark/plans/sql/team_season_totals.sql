WITH grouped AS (SELECT struct_pack(league_id, season, team) AS key, * FROM $team_games)
SELECT unnest(key), side, games,
       COLUMNS('^(secs|pts|t[123][ma]|[od]rb|ast|stl|tov|blkr?|dunk|pfr?|val)\z')
FROM $side_metrics
