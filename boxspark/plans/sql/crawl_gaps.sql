WITH scraped AS (
    SELECT game_id, fetched_at, league_id, season FROM $current_lines
    QUALIFY line_no = min(line_no) OVER (PARTITION BY game_id)
), manned AS (
    SELECT game_id FROM $box_line_load WHERE NOT is_total
    GROUP BY game_id HAVING count(DISTINCT home) = 2
)
SELECT game_id, coalesce(f.league_id, s.league_id) AS league_id, coalesce(f.season, s.season) AS season,
       CASE WHEN f.fetched_at IS NULL THEN 'no_fixture'
            WHEN NOT regexp_full_match(coalesce(result, ''),
                '[[:space:]]*[0-9]{1,4}[[:space:]]*-[[:space:]]*[0-9]{1,4}[[:space:]]*') THEN 'no_result'
            WHEN game_id NOT IN (SELECT game_id FROM $game_results) THEN 'bad_teams'
            WHEN s.fetched_at IS NULL THEN 'no_lines'
            WHEN game_id NOT IN (SELECT game_id FROM manned) THEN 'no_players'
            ELSE 'bad_total' END AS reason,
       greatest(f.fetched_at, s.fetched_at) AS last_fetched_at
FROM $current_fixtures f FULL JOIN scraped s USING (game_id)
WHERE game_id NOT IN (SELECT game_id FROM $team_games)
