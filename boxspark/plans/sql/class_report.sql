WITH margins AS (
    SELECT model, actual AS label, n AS correct,
           sum(n) OVER (PARTITION BY model, actual)::BIGINT AS support,
           sum(n) OVER (PARTITION BY model, predicted) AS claimed
    FROM $confusion_matrix QUALIFY actual = predicted AND support + claimed > 0
), levels AS (
    SELECT *, if(claimed = 0, 0, correct / claimed) AS p, if(support = 0, 0, correct / support) AS r,
           if(p + r = 0, 0, 2 * p * r / (p + r)) AS f
    FROM margins
)
SELECT model, label, p AS precision, r AS recall, f AS f1, support FROM levels
UNION ALL
SELECT model, 'macro avg', avg(COLUMNS('^[prf]\z')), sum(support)::BIGINT FROM levels GROUP BY model
UNION ALL
SELECT model, 'weighted avg', sum(COLUMNS('^[prf]\z') * support) / sum(support), sum(support)::BIGINT
FROM levels GROUP BY model
UNION ALL
SELECT model, 'accuracy', sum(correct) / sum(support) AS share, share, share, sum(support)::BIGINT
FROM levels GROUP BY model
