SELECT row_ord, min(row_ord) OVER alike AS first_row_ord, count(*) OVER alike AS copies,
       season, lg, player_id, team
FROM player_totals
WINDOW alike AS (
    PARTITION BY season, lg, player_id, team, g, gs, mp, fg, fga, x3p, x3pa, x2p, x2pa, ft, fta,
                 orb, drb, trb, ast, stl, blk, tov, pf, pts, trp_dbl
)
QUALIFY row_ord > first_row_ord
