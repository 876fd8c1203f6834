-- uses: prepared_values
SELECT * FROM prepared_values PIVOT (max(standardized) FOR feature IN (
    age, g, mp_per_game, fga_per_game, fg_percent, x3pa_per_game, x3p_percent, fta_per_game,
    ft_percent, trb_per_game, ast_per_game, stl_per_game, blk_per_game, tov_per_game
) GROUP BY season, player_id, split, pts_per_game)
