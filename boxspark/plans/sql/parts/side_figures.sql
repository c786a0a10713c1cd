-- The 34 report figures per `key` of `grouped` and side.
SELECT unnest(key), side, games, secs / 60 / games AS minutes,
       COLUMNS('^(pts|t2[ma])\z') / games, t2_pct, COLUMNS('^t3[ma]\z') / games, t3_pct,
       COLUMNS('^t1[ma]\z') / games, t1_pct, COLUMNS('^(orb|drb|reb)\z') / games,
       COLUMNS('^(ast|stl|tov|blkr?|dunk|pfr?|val|poss)\z') / games,
       pace, oer, efg, play_pct, ft_rate, drb_pct, orb_pct, ast_rate, tov_rate
FROM $side_metrics
