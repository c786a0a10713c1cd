-- One row per numeric cell of the dataset; `value` is null where it is missing.
SELECT row_id, year AS season, metric, if(isfinite(cell), cell, NULL) AS value
FROM (SELECT * EXCLUDE (league_id, player, team) REPLACE (season::DOUBLE AS season), season AS year
      FROM player_seasons)
UNPIVOT INCLUDE NULLS (cell FOR metric IN (COLUMNS(* EXCLUDE (row_id, year))))
