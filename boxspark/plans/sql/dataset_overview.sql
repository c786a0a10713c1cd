WITH missing AS (
    UNPIVOT (SELECT count(*) - count(nullif(nullif(COLUMNS(* EXCLUDE (player, team))::VARCHAR, 'nan'), '-nan')),
                    count(*) - count(COLUMNS('^(player|team)\z'))
             FROM player_seasons)
    ON COLUMNS(*) INTO NAME column_name VALUE n_missing
), described AS (
    SELECT column_name, row_number() OVER ()::INT AS position,
           MAP {'BIGINT': 'bigint', 'INTEGER': 'int', 'VARCHAR': 'string', 'DOUBLE': 'double'}[column_type]
               AS data_type
    FROM (DESCRIBE player_seasons)
)
SELECT d.*, (SELECT count(*) FROM player_seasons) AS n_rows, n_missing
FROM described d JOIN missing USING (column_name)
