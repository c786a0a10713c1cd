-- One row per kept line of a player report and known column; `field` is null if the file lacks it.
WITH files AS (
    SELECT path, string_split_regex(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS texts
    FROM season_files WHERE string_split(path, '/')[-1] GLOB 'pDIA*PlAv.csv'
), numbered AS (
    SELECT path, generate_subscripts(texts, 1)::INT AS line_no, unnest(texts) AS text FROM files
), records AS (
    SELECT path, line_no, [if(f LIKE ';"%"', replace(f[3:-2], '""', '"'), f[2:])
                           FOR f IN regexp_extract_all(';' || text, ';(?:"(?:[^"]|"")*"|[^;]*)')] AS fields
    FROM numbered WHERE text <> ''
), known AS (
    SELECT unnest(map_entries(MAP {
        'player': 'Nombre', 'team': 'Equipo', 'games': 'Partidos', 'minutes': 'Minutos',
        'pts': 'Puntos', 't2m': 'T2 Anotados', 't2a': 'T2 Lanzados', 't2_pct': '% T2',
        't3m': 'T3 Anotados', 't3a': 'T3 Lanzados', 't3_pct': '% T3', 't1m': 'T1 Anotados',
        't1a': 'T1 Lanzados', 't1_pct': '% T1', 'orb': 'Reb. Ofensivos', 'drb': 'Reb. Defensivos',
        'reb': 'Rebotes', 'ast': 'Asistencias', 'stl': 'Robos', 'tov': 'Perdidas', 'blk': 'Tapones',
        'blkr': 'Tapones Recibidos', 'dunk': 'Mates', 'pf': 'Faltas Cometidas',
        'pfr': 'Faltas Recibidas', 'val': 'Valoracion', 'ast_pct': '% Asist',
        'efg': '% Tiro Efectivo', 'ts': '% Tiro Verdadero', 'gscore': 'GScore', 'ft_rate': 'TLR%',
        'sc_poss': 'Posesiones Anotadas', 'nsc_poss': 'Posesiones No Anotadas',
        'floor_pct': 'Floor Percentage', 'pps': 'Puntos por Tiro', 'reb_pct': '% Rebotes',
        'drb_pct': '% Rebotes Def', 'orb_pct': '% Rebotes Of', 'stl_pct': '% Robos',
        'touches': 'Toques', 'usage_pct': 'Uso', 'versatility': 'Versatilidad',
        'win_score': 'Win Scores', 'oer': 'Eficiencia Ofensiva', 'der': 'Eficiencia Defensiva',
        'net': 'Diferencia eficiencia'})) AS entry, path, fields AS headers
    FROM records WHERE line_no = 1
), places AS MATERIALIZED (
    SELECT path, entry.key AS metric, list_position(headers, entry.value) AS place, len(headers) AS width
    FROM known
)
SELECT path, coalesce(string_split(path, '/')[-2], '') AS folder, line_no, metric, fields[place] AS field,
       if(regexp_full_match(trim(field, ' '), '-?[0-9]+(\.[0-9]+)?'), TRY_CAST(field AS DOUBLE), NULL) AS number
FROM records JOIN places USING (path) WHERE line_no > 1 AND len(fields) = width
