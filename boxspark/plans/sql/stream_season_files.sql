SELECT TRY_CAST(folder AS INT) AS season, metric, count(DISTINCT path) AS files, count(*) AS n_rows,
       count(number) AS n, avg(number) AS mean
FROM $file_cells WHERE regexp_full_match(folder, '[0-9]{4}') AND metric NOT IN ('player', 'team')
GROUP BY season, metric
