WITH records AS (
    SELECT league_id, season, team, count(*) AS games, count_if(scored > conceded)::BIGINT AS wins,
           count_if(scored <= conceded)::BIGINT AS losses, sum(scored)::BIGINT AS pts_for,
           sum(conceded)::BIGINT AS pts_against
    FROM $team_results GROUP BY league_id, season, team
), placed AS (
    SELECT *, count(*) OVER (PARTITION BY league_id, season) AS n,
           row_number() OVER (PARTITION BY league_id, season
                              ORDER BY wins DESC, pts_for - pts_against DESC, team)::INT AS place
    FROM records
)
SELECT * EXCLUDE (n),
       CASE WHEN 4 * place <= n THEN 'top' WHEN 4 * (n - place + 1) <= n THEN 'bottom'
            ELSE 'middle' END AS tier
FROM placed
