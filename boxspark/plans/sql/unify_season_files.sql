WITH cells AS MATERIALIZED $file_cells, names AS (
    SELECT path, line_no,
           nullif(regexp_replace(regexp_replace(max(field) FILTER (metric = 'player'),
                                                '^b[''"]', ''), '[''"]\z', ''), '') AS player,
           if(regexp_full_match(folder, '[0-9]{4}'), TRY_CAST(folder AS INT), NULL) AS season,
           nullif(regexp_replace(regexp_replace(max(field) FILTER (metric = 'team'),
                                                '^\[''', ''), '''\]\z', ''), '') AS team
    FROM cells GROUP BY path, line_no, folder
), numbers AS (
    SELECT * FROM (SELECT path, line_no, metric, number FROM cells) PIVOT (max(number) FOR metric IN (
        games, minutes, pts, t2m, t2a, t2_pct, t3m, t3a, t3_pct, t1m, t1a, t1_pct, orb, drb, reb,
        ast, stl, tov, blk, blkr, dunk, pf, pfr, val, ast_pct, efg, ts, gscore, ft_rate, sc_poss,
        nsc_poss, floor_pct, pps, reb_pct, drb_pct, orb_pct, stl_pct, touches, usage_pct,
        versatility, win_score, oer, der, net))
)
SELECT * FROM names JOIN numbers USING (path, line_no)
