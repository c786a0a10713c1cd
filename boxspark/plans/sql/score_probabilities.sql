WITH inputs AS $form_inputs
SELECT id AS request_id, c AS position, code, label, probability, best AS predicted
FROM $model_scores WHERE kind = 'classification'
