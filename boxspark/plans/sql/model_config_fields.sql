WITH entries AS (
    SELECT model_key, generate_subscripts(list, 1)::INT AS position, model_name, unnest(list) AS e
    FROM (SELECT *, TRY_CAST(settings -> 'Metrics' AS JSON[]) AS list FROM $model_configs)
), fields AS (
    SELECT * EXCLUDE (e), e ->> 'id' AS field_id, coalesce(e ->> 'label', field_id) AS label,
           CASE lower(e ->> 'type') WHEN 'str' THEN 'str' WHEN 'int' THEN 'int' ELSE 'float' END AS field_type,
           coalesce(nullif(e ->> 'model_col', ''), replace(field_id, '_', ' ')) AS model_col,
           if(field_type = 'str', coalesce(e ->> 'default', '0'), NULL) AS default_text,
           TRY_CAST(coalesce(e ->> 'default', '0') AS DOUBLE) AS default_number,
           TRY_CAST(e ->> 'min' AS DOUBLE) AS min_value, TRY_CAST(e ->> 'max' AS DOUBLE) AS max_value,
           TRY_CAST(coalesce(e ->> 'step', '1') AS DOUBLE) AS step
    FROM entries
)
SELECT * EXCLUDE (default_number, min_value, max_value, step),
       CASE field_type WHEN 'int' THEN trunc(COLUMNS('_number|_value|step'))
                       WHEN 'float' THEN COLUMNS('_number|_value|step') END
FROM fields
