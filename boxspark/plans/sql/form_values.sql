WITH given AS (
    SELECT *, sent ->> field_id AS raw,
           if(regexp_full_match(raw, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(raw AS DOUBLE)), TRY_CAST(raw AS DOUBLE), NULL) AS parsed,
           CASE field_type WHEN 'int' THEN trunc(parsed) WHEN 'float' THEN parsed END AS typed
    FROM $submitted_forms JOIN $model_config_fields USING (model_key) WHERE sent IS NOT NULL
)
SELECT request_id, position, model_key, model_col,
       if(field_type = 'str', coalesce(raw, default_text), NULL) AS text,
       if(raw IS NULL, default_number, typed) AS number,
       CASE WHEN raw IS NULL THEN 'default' WHEN field_type <> 'str' AND typed IS NULL THEN 'malformed'
            WHEN typed < min_value OR typed > max_value THEN 'out_of_range' ELSE 'ok' END AS state
FROM given
