SELECT request_id AS id, model_key, model_col AS metric, arg_min(number, position) AS value
FROM $form_values JOIN $form_statuses USING (request_id, model_key)
WHERE status = 'ok' AND number IS NOT NULL GROUP BY ALL
