SELECT row_ord, pts, g, pts / nullif(g, 0) AS pts_per_game FROM player_totals
