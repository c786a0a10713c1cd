-- Each request once, with its model and its form if that is a JSON object.
SELECT request_id, submitted_at, model_key,
       if(json_type(TRY_CAST(form AS JSON)) = 'OBJECT', TRY_CAST(form AS JSON), NULL) AS sent
FROM (SELECT DISTINCT * FROM score_requests)
LEFT JOIN (SELECT model_name, max(model_key) AS model_key FROM $model_configs GROUP BY model_name)
USING (model_name)
