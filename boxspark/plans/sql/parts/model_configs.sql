SELECT *, TRY_CAST(config AS JSON) AS settings, settings ->> 'Model Name' AS model_name FROM model_store
