WITH chosen AS (
    SELECT league_id, season, stage,
           regexp_extract_all(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'),
                              '(?s)<table.*?(?:</table>|\z)') AS rounds
    FROM calendar_pages WHERE len(rounds) > 0
    QUALIFY row_number() OVER (PARTITION BY league_id, season, stage
                               ORDER BY fetched_at DESC, page_id DESC) = 1
), tables AS (
    SELECT league_id, season, stage, generate_subscripts(rounds, 1)::INT AS round_no,
           regexp_extract_all(unnest(rounds), '(?s)<td[^>]*>(.*?)</td>', 1) AS cells
    FROM chosen
), elements AS (
    SELECT * EXCLUDE (cells), generate_subscripts(cells, 1) - 1 AS i, unnest(cells) AS markup FROM tables
)
SELECT league_id, season, stage, round_no, (i // 3 + 1)::INT AS slot,
       max(text) FILTER (i % 3 = 0) AS home_team, max(text) FILTER (i % 3 = 1) AS result,
       max(text) FILTER (i % 3 = 2) AS away_team,
       max(string_split(regexp_extract_all(markup, '<a [^>]*href=["'']([^"'']*)', 1)[1], '?p=')[-1])
           FILTER (i % 3 = 1) AS game_code
FROM $plain_texts GROUP BY league_id, season, stage, round_no, slot HAVING count(*) = 3
