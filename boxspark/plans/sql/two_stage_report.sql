WITH sides AS MATERIALIZED $team_games, grouped AS (
    SELECT struct_pack(league_id, season, team, player, scope) AS key, *
    FROM (SELECT *, unnest([if(stage = 1, 'first', 'second'), 'both']) AS scope FROM $player_games)
    SEMI JOIN (SELECT league_id, season FROM sides WHERE stage = 1
               INTERSECT SELECT league_id, season FROM sides WHERE stage = 2) USING (league_id, season)
    WHERE stage IN (1, 2)
)
SELECT * FROM $player_figures
