SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY i.value DESC, metric)::INT AS place,
       code AS cluster, metric, i.value AS player_value,
       f.mean + f.scale * f.weights[code + 1] AS centre_value
FROM $score_forms s JOIN $form_inputs i ON id = request_id
JOIN (SELECT model_key, unnest(features) AS f FROM model_store WHERE kind = 'clustering') m
  ON m.model_key = s.model_key AND f.name = metric
QUALIFY place <= 5
