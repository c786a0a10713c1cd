WITH report AS (
    SELECT *, 2 * games > max(games) OVER (PARTITION BY league_id, season) AS qualified
    FROM $league_player_report
), figures AS (
    UNPIVOT report ON COLUMNS(* EXCLUDE (league_id, season, team, player, games, qualified))
    INTO NAME stat VALUE figure
)
SELECT league_id, season, stat,
       row_number() OVER (PARTITION BY league_id, season, stat
                          ORDER BY round(if(qualified, figure, 0), 6) DESC, player, team)::INT AS place,
       player, team, if(qualified, figure, 0) AS value, qualified
FROM figures
