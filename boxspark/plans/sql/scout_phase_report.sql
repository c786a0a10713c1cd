WITH sides AS $team_games, grouped AS (
    SELECT struct_pack(request_id, team, player, phase, phase_label) AS key, * FROM $scouted_lines
)
SELECT * FROM $player_figures
