-- The players in `lines` on each of the `sides`.
SELECT game_id, team, player, opp, league_id, season, stage, round_no, game_no, home, diff, win,
       p.* EXCLUDE (game_id, home, player)
FROM sides JOIN (
    SELECT game_id, home, player, bool_or(starter) AS starter,
           sum(COLUMNS('^(secs|pts|t[123][ma]|[od]rb|ast|stl|tov|blkr?|dunk|pfr?|val)\z'))::BIGINT
    FROM lines WHERE NOT is_total GROUP BY game_id, home, player
) p USING (game_id, home)
