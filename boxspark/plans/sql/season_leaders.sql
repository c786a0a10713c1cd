WITH report AS (
    SELECT * FROM $league_player_report
    QUALIFY 2 * games > max(games) OVER (PARTITION BY league_id, season)
), figures AS (
    UNPIVOT report ON COLUMNS(* EXCLUDE (league_id, season, team, player, games))
    INTO NAME stat VALUE value
)
SELECT season, stat,
       row_number() OVER (PARTITION BY season, stat
                          ORDER BY round(value, 6) DESC, player, team, league_id)::INT AS place,
       league_id, team, player, games, value
FROM figures QUALIFY place <= 10
