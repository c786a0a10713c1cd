-- Every played game from both sides.
SELECT * EXCLUDE (home_team, away_team, home_pts, away_pts), unnest([home_team, away_team]) AS team,
       unnest([home_pts, away_pts]) AS scored, unnest([away_pts, home_pts]) AS conceded
FROM $game_results
