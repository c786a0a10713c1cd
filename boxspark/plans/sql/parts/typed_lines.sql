-- The accepted rows of `raw_lines`, typed.
WITH trimmed AS (
    SELECT * EXCLUDE (shirt, starter, clock, pts, t2, t3, t1, orb, drb, ast, stl, tov, blk, blkr,
                      dunk, pf, pfr, val),
           regexp_replace(
               COLUMNS('^(starter|clock|pts|t[123]|[od]rb|ast|stl|tov|blkr?|dunk|pfr?|val)\z'),
               '^[[:space:]]+|[[:space:]]+\z', '', 'g')
    FROM raw_lines
), accepted AS MATERIALIZED (
    SELECT * FROM trimmed
    WHERE regexp_full_match(COLUMNS('^(pts|[od]rb|ast|stl|tov|blkr?|dunk|pfr?)\z'), '[0-9]{1,4}')
      AND regexp_full_match(val, '-?[0-9]{1,4}')
      AND list_bool_and([regexp_full_match(coalesce(shot, ''), '(?s)[0-9]{1,4}/[0-9]{1,4}( .*)?')
                         FOR shot IN [t2, t3, t1]])
)
SELECT a.* EXCLUDE (team, player, starter, clock, pts, t2, t3, t1, orb, drb, ast, stl, tov, blk,
                    blkr, dunk, pf, pfr, val),
       coalesce(t.name, '') AS team, coalesce(p.name, '') AS player,
       coalesce(p.name, '') = '' AS is_total, coalesce(a.starter, '') <> '' AS starter,
       CASE WHEN regexp_full_match(clock, '[0-9]{1,4}:[0-9]{1,4}')
            THEN 60 * split_part(clock, ':', 1)::INT + split_part(clock, ':', 2)::INT
            ELSE 0 END AS secs,
       a.pts::INT AS pts,
       split_part(t2, '/', 1)::INT AS t2m, regexp_extract(t2, '/([0-9]+)', 1)::INT AS t2a,
       split_part(t3, '/', 1)::INT AS t3m, regexp_extract(t3, '/([0-9]+)', 1)::INT AS t3a,
       split_part(t1, '/', 1)::INT AS t1m, regexp_extract(t1, '/([0-9]+)', 1)::INT AS t1a,
       COLUMNS('^([od]rb|ast|stl|tov|blkr?|dunk|pfr?|val)\z')::INT
FROM accepted a
LEFT JOIN $folded_names t ON t.raw = a.team
LEFT JOIN $folded_names p ON p.raw = a.player
