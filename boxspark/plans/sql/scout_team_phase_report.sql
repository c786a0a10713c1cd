WITH grouped AS (SELECT struct_pack(request_id, team, phase, phase_label) AS key, * FROM $scouted_sides)
SELECT request_id, team, phase, side, * EXCLUDE (request_id, team, phase, side) FROM $side_figures
