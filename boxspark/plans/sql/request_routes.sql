WITH routed AS (
    SELECT q.*, rule_id, 'calendario/' || competition || '/' || site_group || '/' || season AS address
    FROM report_requests q LEFT JOIN route_rules r
      ON r.division = upper(trim(string_split(q.division, ',')[1], ' '))
     AND (group_code IS NULL OR group_code = upper(trim(string_split(q.division, ',')[2], ' ')))
     AND (season_from IS NULL OR season >= season_from) AND (season_to IS NULL OR season <= season_to)
    QUALIFY row_number() OVER (PARTITION BY request_id
                               ORDER BY group_code IS NULL, season_from DESC NULLS LAST, rule_id) = 1
), planned AS (
    SELECT season, unnest(generate_series(1, rounds)) AS n FROM season_rounds
)
SELECT request_id, coalesce(n, 0)::INT AS round_no, q.season || '/' || (q.season + 1) AS season_label,
       rule_id, address
FROM routed q LEFT JOIN planned p
  ON p.season = q.season AND n BETWEEN coalesce(first_round, n) AND coalesce(last_round, n)
