WITH figures AS (
    UNPIVOT $league_player_report ON COLUMNS(* EXCLUDE (league_id, season, team, player))
    INTO NAME metric VALUE value
), inputs AS (
    SELECT struct_pack(league_id, season, team, player) AS id, unnest(['levels', 'roles']) AS model_key,
           metric, value
    FROM figures
), answers AS (SELECT * FROM $model_scores WHERE best)
SELECT unnest(id), g.value::BIGINT AS games, l.label AS level, l.probability, r.code AS cluster,
       r.label AS profile
FROM answers l JOIN answers r USING (id) JOIN inputs g USING (id)
WHERE l.model_key = 'levels' AND r.model_key = 'roles' AND g.model_key = 'roles' AND g.metric = 'games'
