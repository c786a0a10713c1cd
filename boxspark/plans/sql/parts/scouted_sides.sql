SELECT g.*, t.* EXCLUDE (game_id, team, game_no, opp, home, diff, win)
FROM $labelled_games g JOIN $team_games t USING (game_id, team)
