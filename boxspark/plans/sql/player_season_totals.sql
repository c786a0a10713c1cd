SELECT league_id, season, team, player, games, starts,
       COLUMNS('^(secs|pts|t[123][ma]|[od]rb|ast|stl|tov|blkr?|dunk|pfr?|val)\z'),
       reb, t2_pct, t3_pct, t1_pct
FROM $season_metrics
