WITH inputs AS (SELECT row_id AS id, 'roles' AS model_key, metric, value FROM $dataset_values)
SELECT id AS row_id, code AS cluster, -score AS distance, label AS profile,
       coalesce(['blue', 'red', 'green', 'purple'][c], 'gray') AS colour
FROM $model_scores WHERE best
