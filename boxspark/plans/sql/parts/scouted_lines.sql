SELECT g.*, p.* EXCLUDE (game_id, team, game_no, opp, home, diff, win)
FROM $labelled_games g JOIN $player_games p USING (game_id, team) JOIN $request_words USING (request_id)
WHERE player_words IS NULL OR list_has_any(string_split(replace(player, ',', ''), ' '), player_words)
