SELECT path, row_number() OVER (PARTITION BY path ORDER BY line_no) - 1 AS row_index, player, team,
       COLUMNS('^(games|pts|t[123].*|[od]rb|reb|ast|stl|tov|blkr?|dunk|pfr?|val)\z')::FLOAT
FROM $unify_season_files
