WITH filled AS (
    SELECT row_id, metric, avg(value) OVER (PARTITION BY metric) AS mean, coalesce(value, mean) AS x,
           min(value) OVER (PARTITION BY metric) < max(value) OVER (PARTITION BY metric) AS varies
    FROM $dataset_values
), scaled AS (
    SELECT row_id, metric, if(varies, (x - mean) / stddev_pop(x) OVER (PARTITION BY metric), 0) AS z
    FROM filled
)
SELECT * FROM scaled PIVOT (max(z) FOR metric IN (
    games, pts, t2m, t2a, t2_pct, t3m, t3a, t3_pct, t1m, t1a, t1_pct, orb, drb, reb, ast, stl, tov,
    blk, blkr, dunk, pf, pfr, val))
