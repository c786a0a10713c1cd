SELECT p.league_id, p.season, game_id, p.stage, player,
       printf('Jornada %02d', p.round_no) AS round_label, team, secs / 60 AS minutes, pts,
       t2m, t2a, if(t2a = 0, 0, t2m / t2a) AS t2_pct, t3m, t3a, if(t3a = 0, 0, t3m / t3a) AS t3_pct,
       t1m, t1a, if(t1a = 0, 0, t1m / t1a) AS t1_pct, orb, drb, orb + drb AS reb,
       ast, stl, tov, blk, blkr, dunk, pf, pfr, val, home_team, away_team, win, diff, starter
FROM $player_games p JOIN $game_results USING (game_id)
