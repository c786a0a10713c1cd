WITH report_requests AS (FROM page_requests), listed_games AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY league_id, season, stage, round_no, slot) AS game_id, *
    FROM $calendar_page_scrape
), results AS $played_games,
lines AS MATERIALIZED (SELECT game_id, l.* FROM $stream_game_pages l JOIN listed_games USING (game_code)),
sides AS MATERIALIZED $counted_sides, chosen AS MATERIALIZED (
    SELECT request_id, team, game_id, win, player_words,
           (row_number() OVER played - 1) // if(phase_games > 0, phase_games, 5) AS phase,
           ['all', if(win, 'won', 'lost'), if(home, 'home', 'away'),
            if(abs(diff) > 10, 'easy', 'tough'),
            if(list_has_any(string_split(opp, ' '), top_words), 'top', 'all'),
            if(list_has_any(string_split(opp, ' '), bottom_words), 'bottom', 'all'),
            if(lead(game_id, 3) OVER played IS NULL, 'recent', 'all')] AS segments
    FROM report_requests JOIN $request_words USING (request_id) JOIN sides USING (league_id, season)
    WHERE contains(team, piece)
      AND round_no BETWEEN coalesce(first_round, round_no) AND coalesce(last_round, round_no)
    WINDOW played AS (PARTITION BY request_id, team ORDER BY game_id)
), wanted AS MATERIALIZED (
    SELECT request_id, team, player, phase, pts, segments || [if(starter, 'starter', 'bench')] AS segments
    FROM chosen JOIN $listed_players USING (game_id, team)
    WHERE player_words IS NULL OR list_has_any(string_split(replace(player, ',', ''), ' '), player_words)
), counted AS (
    SELECT request_id, teams, games, player_rows, team_rows, ranking_rows, phase_rows, log_rows, wins, pts
    FROM page_requests
    LEFT JOIN (SELECT request_id, count(DISTINCT team) AS teams, count(*) AS games,
                      count_if(win)::BIGINT AS wins FROM chosen GROUP BY ALL) USING (request_id)
    LEFT JOIN (SELECT request_id, 2 * count(DISTINCT (team, segment)) AS team_rows
               FROM (SELECT *, unnest(segments) AS segment FROM chosen) GROUP BY ALL) USING (request_id)
    LEFT JOIN (SELECT request_id, count(DISTINCT (team, player, segment)) AS player_rows
               FROM (SELECT *, unnest(segments) AS segment FROM wanted) GROUP BY ALL) USING (request_id)
    LEFT JOIN (SELECT request_id, count(DISTINCT (team, player)) AS ranking_rows,
                      count(DISTINCT (team, player, phase)) AS phase_rows, count(*) AS log_rows,
                      sum(pts)::BIGINT AS pts FROM wanted GROUP BY ALL) USING (request_id)
)
SELECT request_id, if(games IS NULL, 'no_data', 'ok') AS status,
       coalesce(COLUMNS(* EXCLUDE (request_id)), 0)
FROM counted
