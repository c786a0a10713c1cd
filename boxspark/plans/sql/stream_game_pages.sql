WITH raw_lines AS MATERIALIZED $game_page_scrape
SELECT * FROM $typed_lines
