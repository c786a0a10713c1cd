SELECT season, metric, count(value) AS n, avg(value) AS mean
FROM $dataset_values WHERE metric <> 'season' GROUP BY season, metric
