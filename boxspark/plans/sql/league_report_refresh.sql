WITH later AS (
    SELECT game_id
    FROM (SELECT game_id, fetched_at FROM box_lines UNION SELECT game_id, fetched_at FROM fixtures)
    WHERE fetched_at > (SELECT max(fetched_at) - to_hours(180 * 24) FROM box_lines)
), touched AS (
    SELECT DISTINCT league_id, season, true AS hit FROM fixtures SEMI JOIN later USING (game_id)
)
SELECT league_id, season, team, player, games, minutes, pts, val, net, hit IS NOT NULL AS rewritten
FROM $league_player_report LEFT JOIN touched USING (league_id, season)
