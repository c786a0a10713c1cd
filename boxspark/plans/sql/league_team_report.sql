WITH grouped AS (SELECT struct_pack(league_id, season, team) AS key, * FROM $team_games)
SELECT * FROM $side_figures
