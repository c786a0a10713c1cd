SELECT request_id, team, game_id, player, starter, secs, pts, val FROM $scouted_lines
