-- uses: player_season_dataset
SELECT season, player_id, mp_per_game, pts_per_game
FROM player_season_dataset
WHERE mp_per_game IS NOT NULL AND pts_per_game IS NOT NULL
