WITH grouped AS (
    SELECT struct_pack(request_id, team, game_id, round_label, win, diff) AS key, * FROM $scouted_sides
)
SELECT request_id, team, game_id, side,
       f.* EXCLUDE (request_id, team, game_id, side, games, win, diff),
       if(side = 'own', r.home_team, r.away_team) AS home_team,
       if(side = 'own', r.away_team, r.home_team) AS away_team,
       if(side = 'own', f.win, NOT f.win) AS win, if(side = 'own', f.diff, -f.diff) AS diff
FROM $side_figures f JOIN $game_results r USING (game_id)
