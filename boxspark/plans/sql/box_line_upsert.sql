WITH raw_lines AS $current_lines
SELECT game_id, fetched_at, count(*) AS lines, count_if(NOT is_total)::BIGINT AS player_lines,
       coalesce(sum(pts) FILTER (home AND NOT is_total), 0)::BIGINT AS home_pts,
       coalesce(sum(pts) FILTER (NOT home AND NOT is_total), 0)::BIGINT AS away_pts
FROM $typed_lines GROUP BY game_id, fetched_at
