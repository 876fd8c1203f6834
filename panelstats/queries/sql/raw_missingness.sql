SELECT column_name, total - recorded AS missing_rows,
       missing_rows / nullif(total, 0) AS missing_share
FROM (SELECT count(*) AS total, count(COLUMNS(*)) FROM player_per_game WHERE lg = 'NBA')
UNPIVOT (recorded FOR column_name IN (
    g, gs, mp_per_game, fga_per_game, fg_percent, x3pa_per_game, x3p_percent, fta_per_game,
    ft_percent, trb_per_game, ast_per_game, stl_per_game, blk_per_game, tov_per_game, pts_per_game
))
