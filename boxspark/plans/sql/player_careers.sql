WITH ordered AS (
    SELECT *, row_number() OVER career AS n, team <> lag(team) OVER career AS moved
    FROM $player_games
    WINDOW career AS (PARTITION BY player ORDER BY season, stage, round_no, game_id, team)
)
SELECT player, count(*) AS games, count(DISTINCT season) AS seasons, count(DISTINCT team) AS teams,
       count(*) FILTER (moved) AS moves, min(season) AS first_season, max(season) AS last_season,
       arg_min(team, n) AS first_team, arg_max(team, n) AS last_team, sum(secs) / 60 AS minutes,
       if(minutes = 0, 0, sum(pts) * 40 / minutes) AS pts_40,
       if(minutes = 0, 0, sum(orb + drb) * 40 / minutes) AS reb_40,
       if(minutes = 0, 0, sum(ast) * 40 / minutes) AS ast_40,
       if(minutes = 0, 0, sum(val) * 40 / minutes) AS val_40
FROM ordered GROUP BY player
