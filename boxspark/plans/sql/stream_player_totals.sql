SELECT league_id, season, team, player, count(DISTINCT game_id) AS games,
       sum(COLUMNS('^(secs|pts|t[123][ma]|[od]rb|ast|stl|tov|blkr?|dunk|pfr?|val)\z'))::BIGINT
FROM $box_line_load WHERE NOT is_total GROUP BY league_id, season, team, player
