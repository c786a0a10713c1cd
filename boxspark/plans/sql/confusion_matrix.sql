WITH counted AS (
    SELECT model, actual, predicted, count(*) AS n FROM prediction_log
    WHERE actual IN ('alto', 'bajo', 'medio') AND predicted IN ('alto', 'bajo', 'medio') GROUP BY ALL
), actuals AS (
    SELECT DISTINCT model, unnest(['alto', 'bajo', 'medio']) AS actual FROM counted
)
SELECT model, actual, predicted, coalesce(n, 0) AS n
FROM (SELECT *, unnest(['alto', 'bajo', 'medio']) AS predicted FROM actuals)
LEFT JOIN counted USING (model, actual, predicted)
