WITH raw_lines AS $current_lines, spelled AS (
    SELECT 'team' AS kind, team AS raw, count(*) AS n FROM raw_lines GROUP BY team
    UNION ALL SELECT 'player', player, count(*) FROM raw_lines GROUP BY player
)
SELECT kind, name, count(*) AS spellings, sum(n)::BIGINT AS lines,
       first(raw ORDER BY n DESC, raw) AS usual
FROM spelled JOIN $folded_names USING (raw) WHERE name <> '' GROUP BY kind, name HAVING count(*) > 1
