SELECT league_id, season, team, player, team_secs, team_pts, team_fgm, team_fga, team_t3m, team_t1m,
       team_t1a, team_orb, team_drb, team_ast, team_stl, team_tov, team_blk, team_pf,
       opp_pts, opp_fgm, opp_fga, opp_t1m, opp_t1a, opp_orb, opp_drb, opp_tov, opp_pf, poss
FROM $season_metrics
