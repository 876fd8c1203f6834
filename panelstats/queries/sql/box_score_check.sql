SELECT row_ord, rule, season, player_id, team
FROM (
    SELECT row_ord, season, player_id, team,
           if(season < 1980, coalesce(x3p, 0), x3p) AS threes,
           if(season < 1980, coalesce(x3pa, 0), x3pa) AS tries,
           list_min([g, gs, mp, fg, fga, x3p, x3pa, x2p, x2pa, ft, fta,
                     orb, drb, trb, ast, stl, blk, tov, pf, pts, trp_dbl]) < 0 AS negative,
           fg > fga OR threes > tries OR x2p > x2pa OR ft > fta AS made_over_attempted,
           gs > g AS starts_over_games,
           fg <> x2p + threes OR fga <> x2pa + tries AS field_goal_sum,
           trb <> orb + drb AS rebound_sum,
           pts <> 2 * fg + threes + ft AS points_sum
    FROM player_totals
) UNPIVOT (broken FOR rule IN (
    negative, made_over_attempted, starts_over_games, field_goal_sum, rebound_sum, points_sum
))
WHERE broken
