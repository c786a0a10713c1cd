SELECT * FROM player_seasons ORDER BY row_id LIMIT 10
