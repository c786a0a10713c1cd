WITH kept AS (
    SELECT league_id, player, season, cluster, if(isfinite(val), val, NULL) AS rating
    FROM player_seasons JOIN $profile_assign USING (row_id) WHERE player <> ''
    QUALIFY row_number() OVER (PARTITION BY league_id, player, season
                               ORDER BY if(isfinite(games), games, NULL) DESC NULLS LAST, row_id) = 1
)
SELECT a.cluster AS from_cluster, b.cluster AS to_cluster, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY a.cluster) AS share,
       avg(b.rating - a.rating) AS val_change
FROM kept a JOIN kept b ON a.league_id = b.league_id AND a.player = b.player AND b.season = a.season + 1
GROUP BY a.cluster, b.cluster
