WITH ordered AS (
    SELECT league_id, season, team, list(scored - conceded ORDER BY stage, round_no, game_id) AS diffs,
           diffs[greatest(len(diffs) - 2, 1):] AS recent
    FROM $team_results GROUP BY league_id, season, team
)
SELECT league_id, season, team, len(diffs) AS games, len([d FOR d IN diffs IF d > 0]) AS wins,
       array_to_string([if(d > 0, 'W', 'L') FOR d IN recent], '') AS last3,
       list_sum(recent)::BIGINT AS last3_diff
FROM ordered
