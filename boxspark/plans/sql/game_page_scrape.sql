WITH shown AS (
    SELECT * REPLACE (regexp_replace(html, '(?s)<!--.*?-->', '', 'g') AS html) FROM game_pages
), found AS (
    SELECT page_id, regexp_extract_all(html, '(?s)<td[^>]*>.*?</td>|<span [^>]*Nombre.*?</span>') AS tags
    FROM shown
), elements AS (
    SELECT page_id, generate_subscripts(tags, 1) AS i, unnest(tags) AS markup FROM found
), cells AS (
    SELECT page_id, text, coalesce(regexp_extract_all(markup, '^<span [^>]*_equipo(\w+)Nombre', 1)[1],
                                   regexp_extract(markup, '^<td[^>]* class=["'']([^"'']*)', 1)) AS kind,
           row_number() OVER (PARTITION BY page_id, kind ORDER BY i)::INT AS line_no
    FROM $plain_texts
), grid AS (
    SELECT * FROM (SELECT * FROM cells WHERE kind NOT IN ('Local', 'Visitante'))
    PIVOT (max(text) FOR kind IN (
        'nombre jugador' AS player, 'dorsal' AS shirt, 'inicial' AS starter, 'minutos' AS clock,
        'puntos' AS pts, 'tiros dos' AS t2, 'tiros tres' AS t3, 'tiros libres' AS t1,
        'rebotes ofensivos' AS orb, 'rebotes defensivos' AS drb, 'asistencias' AS ast,
        'recuperaciones' AS stl, 'perdidas' AS tov, 'tapones favor' AS blk, 'tapones contra' AS blkr,
        'mates' AS dunk, 'faltas cometidas' AS pf, 'faltas recibidas' AS pfr, 'valoracion' AS val))
), filled AS (
    SELECT *, list_count(list_value(*COLUMNS(* EXCLUDE (page_id, line_no)))) AS kinds FROM grid
), chosen AS (
    SELECT page_id, game_code, min(line_no) FILTER (player = '') AS home_total
    FROM filled JOIN game_pages USING (page_id) WHERE kinds > 0
    GROUP BY page_id, game_code, fetched_at HAVING min(kinds) = 19
    QUALIFY row_number() OVER (PARTITION BY game_code ORDER BY fetched_at DESC, page_id DESC) = 1
), teams AS (
    SELECT page_id, max(text) FILTER (kind = 'Local') AS home_team,
           max(text) FILTER (kind = 'Visitante') AS away_team
    FROM cells WHERE line_no = 1 GROUP BY page_id
)
SELECT game_code, line_no, page_id, coalesce(line_no <= home_total, true) AS home,
       coalesce(if(home, home_team, away_team), '') AS team, f.* EXCLUDE (page_id, line_no, kinds)
FROM filled f JOIN chosen USING (page_id) JOIN teams USING (page_id) WHERE kinds > 0
