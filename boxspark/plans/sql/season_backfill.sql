WITH listed_games AS MATERIALIZED $planned_games, results AS $played_games,
lines AS MATERIALIZED (SELECT game_id, l.* FROM $stream_game_pages l JOIN listed_games USING (game_code)),
sides AS $counted_sides, reported AS (
    SELECT league_id, season, count(DISTINCT game_id) AS games,
           count(DISTINCT (team, player)) AS player_rows, 2 * count(DISTINCT team) AS team_rows,
           player_rows AS ranking_rows, count(*) AS log_rows, sum(pts)::BIGINT AS pts
    FROM $listed_players GROUP BY league_id, season
)
SELECT league_id, season, listed, coalesce(COLUMNS('^(games|.*_rows|pts)\z'), 0)
FROM (SELECT league_id, season, count(*) AS listed FROM listed_games GROUP BY ALL)
LEFT JOIN reported USING (league_id, season)
