-- The raw lines of each game's latest fetch, once each.
SELECT DISTINCT * FROM box_lines QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY game_id)
