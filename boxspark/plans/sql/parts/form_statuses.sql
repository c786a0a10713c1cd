SELECT request_id, model_key,
       CASE WHEN model_key IS NULL THEN 'unknown_model' WHEN sent IS NULL THEN 'bad_form'
            WHEN request_id IN (SELECT request_id FROM $form_values
                                WHERE state IN ('malformed', 'out_of_range')) THEN 'bad_value'
            ELSE m.status END AS status
FROM $submitted_forms LEFT JOIN $model_feature_check m USING (model_key)
