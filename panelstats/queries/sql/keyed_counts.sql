-- Each of the 21 counts of each keyed line as a row.
-- uses: keyed_lines
SELECT row_ord, season, player_id, team, is_subtotal, stat, value
FROM keyed_lines UNPIVOT INCLUDE NULLS (value FOR stat IN (
    g, gs, mp, fg, fga, x3p, x3pa, x2p, x2pa, ft, fta,
    orb, drb, trb, ast, stl, blk, tov, pf, pts, trp_dbl
))
