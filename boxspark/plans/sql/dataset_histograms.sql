WITH binned AS (
    SELECT metric, min(value) OVER whole AS lo, max(value) OVER whole AS hi,
           if(hi = lo, 0, least(floor(30 * (value - lo) / (hi - lo) + 1e-9), 29)) AS bin
    FROM $dataset_values WHERE value IS NOT NULL WINDOW whole AS (PARTITION BY metric)
), bins AS (
    SELECT *, unnest(range(30))::INT AS bin FROM (SELECT DISTINCT metric, lo, hi FROM binned)
)
SELECT metric, bins.bin, lo + bins.bin * (hi - lo) / 30 AS bin_low,
       lo + (bins.bin + 1) * (hi - lo) / 30 AS bin_high, coalesce(n, 0) AS n
FROM bins LEFT JOIN (SELECT metric, bin, count(*) AS n FROM binned GROUP BY ALL) USING (metric, bin)
