WITH sides AS $team_games, marked AS $scouted_lines,
grouped AS (SELECT struct_pack(request_id, team, player, segment) AS key, * FROM $player_segments)
SELECT * FROM $player_figures
