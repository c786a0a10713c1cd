WITH cells AS (
    SELECT game_id, line_no, cell, raw,
           regexp_replace(coalesce(raw, ''), '^[[:space:]]+|[[:space:]]+\z', '', 'g') AS text
    FROM $current_lines UNPIVOT INCLUDE NULLS (
        raw FOR cell IN (clock, pts, t2, t3, t1, orb, drb, ast, stl, tov, blk, blkr, dunk, pf, pfr, val))
)
SELECT game_id, line_no, cell, raw, if(text = '', 'missing', 'malformed') AS reason,
       bool_or(cell <> 'clock') OVER (PARTITION BY game_id, line_no) AS line_rejected
FROM cells
WHERE NOT CASE WHEN cell = 'clock' THEN regexp_full_match(text, '[0-9]{1,4}:[0-9]{1,4}')
               WHEN cell = 'val' THEN regexp_full_match(text, '-?[0-9]{1,4}')
               WHEN cell IN ('t2', 't3', 't1')
                   THEN regexp_full_match(text, '(?s)[0-9]{1,4}/[0-9]{1,4}( .*)?')
               ELSE regexp_full_match(text, '[0-9]{1,4}') END
