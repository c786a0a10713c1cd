WITH report AS (
    SELECT r.*, games > coalesce(min_games, max(games) OVER (PARTITION BY request_id, team) / 2) AS qualified
    FROM $scout_player_report r JOIN report_requests USING (request_id) WHERE segment = '1 Average'
), figures AS (
    UNPIVOT report ON COLUMNS(* EXCLUDE (request_id, team, player, segment, games, qualified))
    INTO NAME stat VALUE figure
)
SELECT request_id, team, stat,
       row_number() OVER (PARTITION BY request_id, team, stat
                          ORDER BY round(if(qualified, figure, 0), 6) DESC, player)::INT AS place,
       player, if(qualified, figure, 0) AS value, qualified
FROM figures
