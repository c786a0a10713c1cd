WITH chosen AS (
    SELECT * REPLACE (row_number() OVER (PARTITION BY request_id, team
                                         ORDER BY stage, round_no, game_id)::INT AS game_no),
           count(*) OVER (PARTITION BY request_id, team) AS played
    FROM report_requests JOIN $request_words USING (request_id) JOIN $team_games USING (league_id, season)
    WHERE contains(team, piece)
      AND round_no BETWEEN coalesce(first_round, round_no) AND coalesce(last_round, round_no)
)
SELECT request_id, team, game_id, game_no,
       ceil(game_no / if(phase_games > 0, phase_games, 5))::INT AS phase, opp, home, diff, win,
       diff NOT BETWEEN -10 AND 10 AS easy, list_has_any(string_split(opp, ' '), top_words) AS vs_top,
       list_has_any(string_split(opp, ' '), bottom_words) AS vs_bottom, game_no > played - 3 AS last3
FROM chosen
