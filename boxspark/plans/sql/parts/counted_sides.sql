-- Both sides of each game in `results` whose `lines` are complete.
WITH complete AS (
    SELECT game_id FROM lines GROUP BY game_id
    HAVING count_if(home AND is_total) = 1 AND count_if(NOT home AND is_total) = 1
       AND count_if(home AND NOT is_total) > 0 AND count_if(NOT home AND NOT is_total) > 0
), totals AS (
    SELECT game_id, home, COLUMNS('^(secs|pts|t[123][ma]|[od]rb|ast|stl|tov|blkr?|dunk|pfr?|val)\z')
    FROM lines SEMI JOIN complete USING (game_id) WHERE is_total
), opposing AS (
    SELECT game_id, NOT home AS home, COLUMNS(* EXCLUDE (game_id, home)) AS "opp_\0" FROM totals
), paired AS (
    SELECT game_id, if(home, home_team, away_team) AS team, if(home, away_team, home_team) AS opp,
           league_id, season, stage, round_no, home,
           if(home, home_pts - away_pts, away_pts - home_pts) AS diff, diff > 0 AS win,
           t.* EXCLUDE (game_id, home), o.* EXCLUDE (game_id, home)
    FROM totals t JOIN opposing o USING (game_id, home) JOIN results USING (game_id)
)
SELECT game_id, team, opp, league_id, season, stage, round_no,
       row_number() OVER (PARTITION BY league_id, season, team
                          ORDER BY stage, round_no, game_id)::INT AS game_no,
       * EXCLUDE (game_id, team, opp, league_id, season, stage, round_no)
FROM paired
