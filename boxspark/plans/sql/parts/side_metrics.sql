-- Totals and metrics per `key` of `grouped`, whose rows are team games, for team and opponents.
WITH summed AS (
    SELECT key, 'own' AS side, count(*) AS games,
           sum(COLUMNS('^(secs|pts|t[123][ma]|[od]rb|ast|stl|tov|blkr?|dunk|pfr?|val)\z'))::BIGINT
    FROM grouped GROUP BY key
    UNION ALL
    SELECT key, 'rival', count(*), sum(COLUMNS('^opp_'))::BIGINT FROM grouped GROUP BY key
), basics AS (
    SELECT *, t2m + t3m AS fgm, t2a + t3a AS fga, orb + drb AS reb,
           if(t2a = 0, 0, t2m / t2a) AS t2_pct, if(t3a = 0, 0, t3m / t3a) AS t3_pct,
           if(t1a = 0, 0, t1m / t1a) AS t1_pct,
           trunc(0.96 * (fga + tov + 0.44 * t1a - orb))::BIGINT AS poss
    FROM summed
), others AS (
    SELECT key, if(side = 'own', 'rival', 'own') AS side, COLUMNS('^(poss|orb|drb)\z') AS "other_\0"
    FROM basics
)
SELECT *, coalesce(poss / nullif(poss + other_poss, 0), 0) AS pace,
       if(poss = 0, 0, 100 * pts / poss) AS oer, if(fga = 0, 0, 100 * (fgm + 0.5 * t3m) / fga) AS efg,
       coalesce(100 * (fgm + 0.4 * t1a * (1 - pow(1 - t1_pct, 2)))
                / nullif(fga + 0.4 * t1a + tov, 0), 0) AS play_pct,
       if(fga = 0, 0, 100 * t1m / fga) AS ft_rate,
       coalesce(100 * drb / nullif(drb + other_orb, 0), 0) AS drb_pct,
       coalesce(100 * orb / nullif(orb + other_drb, 0), 0) AS orb_pct,
       coalesce(100 * ast / nullif(fga + 0.44 * t1a + ast + tov, 0), 0) AS ast_rate,
       coalesce(100 * tov / nullif(fga + 0.44 * t1a + tov, 0), 0) AS tov_rate
FROM basics JOIN others USING (key, side)
