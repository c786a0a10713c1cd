-- The folded target, opponent words and player words of every request.
WITH raw_lines AS (
    SELECT request_id, 'target' AS kind, target AS team, '' AS player FROM report_requests
    UNION ALL SELECT request_id, 'top', unnest(top_teams), '' FROM report_requests
    UNION ALL SELECT request_id, 'bottom', unnest(bottom_teams), '' FROM report_requests
    UNION ALL SELECT request_id, 'player', unnest(string_split(players, ',')), '' FROM report_requests
)
SELECT request_id, max(name) FILTER (kind = 'target') AS piece,
       coalesce(list(name) FILTER (kind = 'top'), []) AS top_words,
       coalesce(list(name) FILTER (kind = 'bottom'), []) AS bottom_words,
       list(replace(name, ' ', '')) FILTER (kind = 'player') AS player_words
FROM raw_lines JOIN $folded_names ON raw = team WHERE name <> '' GROUP BY request_id
