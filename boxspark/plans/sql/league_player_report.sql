WITH sides AS $team_games,
grouped AS (SELECT struct_pack(league_id, season, team, player) AS key, * FROM $player_games)
SELECT * FROM $player_figures
