WITH sides AS MATERIALIZED $team_games, marked AS (
    SELECT p.*, tier = 'top' AS vs_top, tier = 'bottom' AS vs_bottom, game_no > played - 3 AS last3
    FROM $player_games p
    JOIN (SELECT league_id, season, team, count(*) AS played FROM sides GROUP BY ALL)
        USING (league_id, season, team)
    JOIN (SELECT league_id, season, team AS opp, tier FROM $league_standings)
        USING (league_id, season, opp)
), grouped AS (
    SELECT struct_pack(league_id, season, team, player, segment) AS key, * FROM $player_segments
)
SELECT league_id, season, team, player, segment, games, minutes, pts, reb, ast, val, ts, usage_pct,
       oer, der, net
FROM $player_figures
