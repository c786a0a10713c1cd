WITH inputs AS $form_inputs
SELECT request_id, s.model_key, status, if(kind = 'regression', NULL, code) AS code,
       if(kind = 'regression', NULL, label) AS label,
       CASE kind WHEN 'clustering' THEN -score WHEN 'regression' THEN score ELSE probability END AS value
FROM $form_statuses s LEFT JOIN (SELECT * FROM $model_scores WHERE best) ON id = request_id
