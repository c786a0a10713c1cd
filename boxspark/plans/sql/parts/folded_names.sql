-- The key of every team and player name in `raw_lines`. Accents and the no-break space are all of
-- Unicode normalisation that DuckDB can express.
SELECT raw, trim(regexp_replace(upper(regexp_replace(
           strip_accents(replace(raw, chr(160), ' ')), '[^\x00-\x7F]', '', 'g')),
           '[[:space:]]+', ' ', 'g')) AS name
FROM (SELECT team AS raw FROM raw_lines UNION SELECT player FROM raw_lines)
