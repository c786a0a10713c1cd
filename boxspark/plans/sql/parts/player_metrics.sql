-- Totals and metrics per `key` of `grouped`, whose rows are player games of the `sides`.
WITH context AS (
    SELECT game_id, team, t2m + t3m AS team_fgm, t2a + t3a AS team_fga,
           opp_t2m + opp_t3m AS opp_fgm, opp_t2a + opp_t3a AS opp_fga,
           COLUMNS('^(secs|pts|t3m|t1[ma]|[od]rb|ast|stl|tov|blk|pf)\z') AS "team_\0",
           COLUMNS('^opp_(pts|t1[ma]|[od]rb|tov|pf)\z')
    FROM sides
), summed AS (
    SELECT key, count(*) AS games, count_if(starter)::BIGINT AS starts,
           sum(COLUMNS('^(secs|pts|t[123][ma]|[od]rb|ast|stl|tov|blkr?|dunk|pfr?|val|(team|opp)_.*)\z'))::BIGINT
    FROM grouped JOIN context USING (game_id, team) GROUP BY key
), basics AS (
    SELECT *, t2m + t3m AS fgm, t2a + t3a AS fga, orb + drb AS reb,
           if(t2a = 0, 0, t2m / t2a) AS t2_pct, if(t3a = 0, 0, t3m / t3a) AS t3_pct,
           if(t1a = 0, 0, t1m / t1a) AS t1_pct, pow(1 - t1_pct, 2) AS miss,
           if(team_secs = 0, 0, 5 * secs / team_secs) AS s,
           coalesce(team_orb / nullif(team_orb + opp_drb, 0), 0) AS r,
           coalesce(opp_orb / nullif(opp_orb + team_drb, 0), 0) AS opp_r,
           coalesce(opp_fgm / nullif(opp_fga, 0), 0) AS g,
           pow(1 - coalesce(opp_t1m / nullif(opp_t1a, 0), 0), 2) AS opp_miss,
           team_fgm + if(team_t1a = 0, 0, 0.4 * team_t1a * (1 - pow(1 - team_t1m / team_t1a, 2))) AS scp,
           coalesce(scp / nullif(team_fga + 0.4 * team_t1a + team_tov, 0), 0) AS play,
           (team_fga + 0.4 * team_t1a - 1.07 * r * (team_fga - team_fgm) + team_tov
            + opp_fga + 0.4 * opp_t1a - 1.07 * opp_r * (opp_fga - opp_fgm) + opp_tov) / 2 AS poss
    FROM summed
), weights AS (
    SELECT *, coalesce((1 - r) * play / nullif((1 - r) * play + r * (1 - play), 0), 0) AS w,
           coalesce(g * (1 - opp_r) / nullif(g * (1 - opp_r) + (1 - g) * opp_r, 0), 0) AS f,
           if(team_secs > 0 AND 5 * secs::HUGEINT * team_fgm = fgm::HUGEINT * team_secs,
              0, s * team_fgm - fgm) AS mates,
           if(team_secs = 0 OR team_fgm = fgm OR mates = 0, 0,
              s * (team_ast - ast) / (team_fgm - fgm) + (1 - s) * (s * team_ast - ast) / mates) AS q,
           coalesce(ast * (team_pts - team_t1m - pts + t1m) / nullif(4 * (team_fga - fga), 0), 0) AS a
    FROM basics
), credits AS (
    SELECT *, 1 - coalesce(w * play * team_orb / nullif(scp, 0), 0) AS adj,
           if(fga = 0, 0, 1 - q * (pts - t1m) / (4 * fga)) AS k,
           (fgm * k + a + 0.4 * t1a * (1 - miss)) * adj + orb * w * play AS sc_poss,
           (fga - fgm) * (1 - 1.07 * r) + 0.4 * t1a * miss + tov AS nsc_poss,
           (2 * (fgm + 0.5 * t3m) * k + t1m
            + coalesce(2 * a * (team_fgm - fgm + 0.5 * (team_t3m - t3m)) / nullif(team_fgm - fgm, 0), 0))
           * adj + coalesce(orb * w * play * team_pts / nullif(scp, 0), 0) AS produced,
           stl + blk * f * (1 - 1.07 * opp_r) + drb * (1 - f)
           + if(opp_t1a = 0 OR team_pf = 0, 0,
                ((opp_fga - opp_fgm - team_blk) * f * (1 - 1.07 * opp_r) + opp_tov - team_stl)
                * coalesce(secs / nullif(team_secs, 0), 0)
                + 0.4 * opp_t1a * opp_miss * pf / team_pf) AS stops
    FROM weights
)
SELECT *, if(fga = 0, 0, (fgm + 0.5 * t3m) / fga) AS efg,
       if(fga + t1a = 0, 0, pts / (2 * (fga + 0.44 * t1a))) AS ts,
       if(fga = 0, 0, 100 * t1m / fga) AS ft_rate, if(fga = 0, 0, (2 * t2m + 3 * t3m) / fga) AS pps,
       if(mates = 0, 0, 100 * ast / mates) AS ast_pct,
       coalesce(100 * reb / nullif(s * (team_orb + team_drb + opp_orb + opp_drb), 0), 0) AS reb_pct,
       coalesce(100 * drb / nullif(s * (team_drb + opp_orb), 0), 0) AS drb_pct,
       coalesce(100 * orb / nullif(s * (team_orb + opp_drb), 0), 0) AS orb_pct,
       coalesce(100 * stl / nullif(s * poss, 0), 0) AS stl_pct,
       coalesce(100 * (fga + 0.44 * t1a + tov)
                / nullif(s * (team_fga + 0.44 * team_t1a + team_tov), 0), 0) AS usage_pct,
       if(team_t1a = 0 OR opp_pf = 0, 0, fga + tov + ast / 0.17 + t1a * opp_pf / team_t1a) AS touches,
       (pts + 0.4 * fgm + 0.7 * orb + 0.3 * drb + stl + 0.7 * ast + 0.7 * blk - 0.7 * fga
        - 0.4 * (t1a - t1m) - 0.4 * pf - tov)::DOUBLE AS gscore,
       pow(pts::DOUBLE * reb * ast, 0.333) AS versatility,
       (pts + reb + stl + 0.5 * ast + 0.5 * blk - fga - tov - 0.5 * t1a - 0.5 * pf)::DOUBLE AS win_score,
       coalesce(100 * sc_poss / nullif(sc_poss + nsc_poss, 0), 0) AS floor_pct,
       100 * produced / nullif(trunc(round(sc_poss, 10)) + trunc(round(nsc_poss, 10)), 0) AS own_oer,
       coalesce(own_oer < 1, true) AS from_team,
       if(from_team, coalesce(100 * team_pts / nullif(poss, 0), 0), own_oer) AS oer,
       coalesce(80 * opp_pts / nullif(poss, 0), 0)
       + 20 * if(opp_t1a = 0, 0, coalesce(opp_pts / nullif(opp_fgm + 0.4 * opp_t1a * (1 - opp_miss), 0), 0))
         * (1 - coalesce(stops * team_secs / nullif(poss * secs, 0), 0)) AS der,
       oer - der AS net
FROM credits
