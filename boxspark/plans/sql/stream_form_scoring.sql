SELECT make_timestamp(epoch_us(submitted_at))::DATE AS day, coalesce(s.model_key, '') AS model_key,
       status, coalesce(label, '') AS label, count(*) AS n, avg(value) AS mean_value
FROM $score_forms s JOIN $submitted_forms USING (request_id) GROUP BY ALL
