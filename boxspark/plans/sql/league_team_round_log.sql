WITH grouped AS (SELECT struct_pack(game_id, team, win, diff) AS key, * FROM $team_games)
SELECT league_id, season, game_id, stage, key.team, side,
       printf('Jornada %02d', round_no) AS round_label, secs / 60 AS minutes, pts, t2m, t2a, t2_pct,
       t3m, t3a, t3_pct, t1m, t1a, t1_pct, orb, drb, reb, ast, stl, tov, blk, blkr, dunk, pf, pfr, val,
       if(side = 'own', r.home_team, r.away_team) AS home_team,
       if(side = 'own', r.away_team, r.home_team) AS away_team,
       if(side = 'own', key.win, NOT key.win) AS win, if(side = 'own', key.diff, -key.diff) AS diff
FROM $side_metrics JOIN $game_results r ON r.game_id = key.game_id
