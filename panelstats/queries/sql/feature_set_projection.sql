-- uses: player_season_dataset
SELECT season, player_id, pts_per_game, age, g, mp_per_game,
       trb_per_game, ast_per_game, stl_per_game, blk_per_game, tov_per_game
FROM player_season_dataset
WHERE pts_per_game IS NOT NULL
