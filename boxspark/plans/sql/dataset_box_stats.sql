WITH fenced AS (
    SELECT *, value < q1 - 1.5 * (q3 - q1) - 1e-9 AS low, value > q3 + 1.5 * (q3 - q1) + 1e-9 AS high
    FROM $dataset_values JOIN $dataset_summary USING (metric) WHERE metric <> 'season'
)
SELECT metric, n, q1, median, q3, min(value) FILTER (NOT (low OR high)) AS whisker_low,
       max(value) FILTER (NOT (low OR high)) AS whisker_high,
       count(*) FILTER (low) AS low_outliers, count(*) FILTER (high) AS high_outliers
FROM fenced GROUP BY ALL
