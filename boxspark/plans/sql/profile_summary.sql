WITH cells AS (
    SELECT *, avg(value) OVER whole AS centre, stddev_samp(value) OVER whole AS spread
    FROM $dataset_values JOIN $profile_assign USING (row_id)
    WHERE regexp_full_match(metric, 'games|pts|t[123].*|[od]rb|reb|ast|stl|tov|blkr?|dunk|pfr?|val')
    WINDOW whole AS (PARTITION BY metric)
)
SELECT cluster, metric, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       (mean - any_value(centre)) / nullif(any_value(spread), 0) AS z
FROM cells GROUP BY cluster, metric
