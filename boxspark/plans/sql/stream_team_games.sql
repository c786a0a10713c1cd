SELECT game_id, team, opp, league_id, season, home, diff, win, pts, opp_pts, val, opp_val
FROM $team_games
