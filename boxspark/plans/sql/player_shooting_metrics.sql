SELECT league_id, season, team, player, efg, ts, ft_rate, pps FROM $season_metrics
