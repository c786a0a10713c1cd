WITH lines AS MATERIALIZED $box_line_load, results AS $game_results, sides AS $counted_sides
SELECT * FROM $listed_players
