SELECT row_number() OVER (ORDER BY league_id, c.season, stage, round_no, slot) AS game_id, c.*
FROM $calendar_page_scrape c JOIN season_rounds r ON r.season = c.season AND round_no <= rounds
