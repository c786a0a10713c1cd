SELECT folder, metric, count(*) FILTER (field IS NULL) AS n_absent,
       count(*) FILTER (trim(field, ' ') = '') AS n_empty, count(number) AS n_numeric,
       count(*) - n_absent - n_empty - n_numeric AS n_unreadable
FROM $file_cells WHERE metric NOT IN ('player', 'team') GROUP BY folder, metric
