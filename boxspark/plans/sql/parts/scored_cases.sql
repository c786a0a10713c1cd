-- Each fully scored case once per level.
SELECT model, prediction_id, actual, unnest(['alto', 'bajo', 'medio']) AS level,
       unnest([p_alto, p_bajo, p_medio]) AS score
FROM prediction_log
WHERE actual IN ('alto', 'bajo', 'medio') AND isfinite(p_alto) AND isfinite(p_bajo) AND isfinite(p_medio)
