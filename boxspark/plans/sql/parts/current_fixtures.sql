SELECT * FROM fixtures QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) = 1
