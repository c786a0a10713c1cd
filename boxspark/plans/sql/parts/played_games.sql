-- The rows of `listed_games` with a readable result and two different teams.
WITH raw_lines AS (SELECT home_team AS team, away_team AS player FROM listed_games)
SELECT game_id, league_id, season, stage, round_no, h.name AS home_team, a.name AS away_team,
       TRY_CAST(regexp_extract_all(result, '[0-9]+')[1] AS INT) AS home_pts,
       TRY_CAST(regexp_extract_all(result, '[0-9]+')[2] AS INT) AS away_pts
FROM listed_games g
JOIN $folded_names h ON h.raw = g.home_team
JOIN $folded_names a ON a.raw = g.away_team
WHERE regexp_full_match(result, '[[:space:]]*[0-9]{1,4}[[:space:]]*-[[:space:]]*[0-9]{1,4}[[:space:]]*')
  AND h.name <> '' AND a.name <> '' AND h.name <> a.name
