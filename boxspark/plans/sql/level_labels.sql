WITH rated AS (SELECT row_id, val FROM player_seasons WHERE isfinite(val)),
sorted AS (SELECT list(val ORDER BY val) AS v, count(*) - 1 AS last FROM rated), cuts AS (
    SELECT [v[i // 3 + 1] + if(i % 3 = 0, 0, (v[i // 3 + 2] - v[i // 3 + 1]) * (i % 3) / 3)
            FOR i IN [last, 2 * last]] AS cut
    FROM sorted
), compared AS (
    SELECT *, (SELECT cut[1] FROM cuts) AS cut_low, (SELECT cut[2] FROM cuts) AS cut_high FROM rated
)
SELECT row_id, val,
       CASE WHEN val <= cut_low THEN 'bajo' WHEN val <= cut_high THEN 'medio' ELSE 'alto' END AS level,
       CASE level WHEN 'alto' THEN 0 WHEN 'bajo' THEN 1 ELSE 2 END AS level_code, cut_low, cut_high
FROM compared
