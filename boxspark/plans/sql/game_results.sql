WITH listed_games AS $current_fixtures
SELECT * FROM $played_games
