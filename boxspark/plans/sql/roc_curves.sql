SELECT DISTINCT model, level, score AS threshold,
       count(*) FILTER (actual = level) OVER above AS tp, count(*) FILTER (actual <> level) OVER above AS fp,
       tp / nullif(count(*) FILTER (actual = level) OVER curve, 0) AS tpr,
       fp / nullif(count(*) FILTER (actual <> level) OVER curve, 0) AS fpr
FROM $scored_cases
WINDOW curve AS (PARTITION BY model, level), above AS (PARTITION BY model, level ORDER BY score DESC)
