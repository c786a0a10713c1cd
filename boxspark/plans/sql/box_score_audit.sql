WITH lines AS MATERIALIZED $box_line_load, amounts AS (
    UNPIVOT lines ON COLUMNS('^(secs|pts|t[123][ma]|[od]rb|ast|stl|tov|blkr?|dunk|pfr?|val)\z')
    INTO NAME kind VALUE amount
), checks AS (
    SELECT game_id, home, 'sum_' || kind AS check_name,
           sum(amount) FILTER (NOT is_total) AS expected, sum(amount) FILTER (is_total) AS found
    FROM amounts GROUP BY game_id, home, kind
    UNION ALL
    SELECT game_id, home, 'result', if(home, home_pts, away_pts), pts
    FROM lines JOIN $game_results USING (game_id) WHERE is_total
    UNION ALL
    SELECT game_id, home, unnest(['points', 'shots', 'starters']), unnest([0, 0, 5]),
           unnest([count_if(pts <> 2 * t2m + 3 * t3m + t1m),
                   count_if(t2m > t2a OR t3m > t3a OR t1m > t1a), count_if(starter)])
    FROM lines WHERE NOT is_total GROUP BY game_id, home
)
SELECT game_id, team, check_name, expected::BIGINT AS expected, found::BIGINT AS found
FROM checks JOIN $team_games USING (game_id, home) WHERE expected <> found
