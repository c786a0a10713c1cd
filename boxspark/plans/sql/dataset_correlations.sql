WITH paired AS (
    SELECT a.metric AS metric_a, b.metric AS metric_b,
           if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM $dataset_values a JOIN $dataset_values b USING (row_id)
)
SELECT metric_a, metric_b, count(x) AS n, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
FROM paired GROUP BY metric_a, metric_b
