-- By the rank-sum formula of Mann and Whitney.
WITH ranked AS (
    SELECT *, actual = level AS positive,
           rank() OVER (PARTITION BY model, scope ORDER BY score)
           + (count(*) OVER (PARTITION BY model, scope, score) - 1) / 2 AS middle_rank
    FROM (SELECT *, unnest([level, 'micro']) AS scope FROM $scored_cases)
), areas AS (
    SELECT model, scope, count(DISTINCT prediction_id) AS n,
           (sum(middle_rank) FILTER (positive) - count_if(positive) * (count_if(positive) + 1) / 2)
           / nullif(count_if(positive) * count_if(NOT positive), 0) AS auc
    FROM ranked GROUP BY model, scope
)
SELECT * FROM areas
UNION ALL
SELECT model, 'macro', max(n), if(count(auc) = 3, avg(auc), NULL)
FROM areas WHERE scope <> 'micro' GROUP BY model
