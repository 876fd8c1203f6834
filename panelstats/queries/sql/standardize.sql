-- uses: feature_matrix
SELECT * EXCLUDE (fga_per_game, fg_percent, x3pa_per_game, x3p_percent, fta_per_game, ft_percent)
FROM feature_matrix
