-- Each feature and the target of each player-season as a row, with the target beside it.
-- uses: player_season_dataset
SELECT season, player_id, target, feature, value
FROM (SELECT *, pts_per_game AS target FROM player_season_dataset)
UNPIVOT INCLUDE NULLS (value FOR feature IN (
    age, g, mp_per_game, fga_per_game, fg_percent, x3pa_per_game, x3p_percent, fta_per_game,
    ft_percent, trb_per_game, ast_per_game, stl_per_game, blk_per_game, tov_per_game, pts_per_game
))
