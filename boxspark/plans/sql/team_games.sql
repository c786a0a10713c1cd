WITH lines AS MATERIALIZED $box_line_load, results AS $game_results
SELECT * FROM $counted_sides
