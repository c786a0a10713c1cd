WITH listed_games AS MATERIALIZED $planned_games, results AS $played_games,
lines AS MATERIALIZED (SELECT game_id, l.* FROM $stream_game_pages l JOIN listed_games USING (game_code)),
sides AS $counted_sides,
grouped AS (SELECT struct_pack(player, season, league_id, team) AS key, * FROM $listed_players)
SELECT * FROM $player_figures
