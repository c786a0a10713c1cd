WITH report AS (SELECT *, if(minutes = 0, 1, 40 / minutes) AS factor FROM $scout_phase_report)
SELECT request_id, team, player, phase, games, minutes,
       COLUMNS('^(pts|t2[ma])\z') * factor, t2_pct, COLUMNS('^t3[ma]\z') * factor, t3_pct,
       COLUMNS('^t1[ma]\z') * factor, t1_pct,
       COLUMNS('^([od]rb|reb|ast|stl|tov|blkr?|dunk|pfr?|val)\z') * factor,
       ast_pct, efg, ts, gscore * factor AS gscore, ft_rate, COLUMNS('^n?sc_poss\z') * factor,
       floor_pct, pps, reb_pct, drb_pct, orb_pct, stl_pct, touches * factor AS touches, usage_pct,
       COLUMNS('^(versatility|win_score)\z') * factor, oer, der, net
FROM report
