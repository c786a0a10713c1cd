WITH supplied AS (
    SELECT model_key, list(model_col) AS names FROM $model_config_fields
    WHERE field_type <> 'str' GROUP BY model_key
), checked AS (
    SELECT model_key, kind, model_name IS NOT NULL AS listed, coalesce(len(features), 0)::INT AS n_features,
           coalesce([f.name FOR f IN features IF NOT coalesce(list_contains(names, f.name), false)], [])
               AS missing
    FROM $model_configs LEFT JOIN supplied USING (model_key)
)
SELECT * EXCLUDE (kind),
       CASE WHEN coalesce(kind, '') NOT IN ('clustering', 'classification', 'regression')
                 OR n_features = 0 THEN 'no_model'
            WHEN len(missing) > 0 THEN 'missing_features' ELSE 'ok' END AS status
FROM checked
