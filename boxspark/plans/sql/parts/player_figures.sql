-- The 44 report figures per `key` of `grouped`.
SELECT unnest(key), games, secs / 60 / games AS minutes,
       COLUMNS('^(pts|t2[ma])\z') / games, t2_pct, COLUMNS('^t3[ma]\z') / games, t3_pct,
       COLUMNS('^t1[ma]\z') / games, t1_pct, COLUMNS('^(orb|drb|reb)\z') / games,
       COLUMNS('^(ast|stl|tov|blkr?|dunk|pfr?|val)\z') / games,
       ast_pct, efg, ts, gscore / games AS gscore, ft_rate, COLUMNS('^n?sc_poss\z') / games,
       floor_pct, pps, reb_pct, drb_pct, orb_pct, stl_pct, touches / games AS touches, usage_pct,
       COLUMNS('^(versatility|win_score)\z') / games, oer, der, net
FROM $player_metrics
