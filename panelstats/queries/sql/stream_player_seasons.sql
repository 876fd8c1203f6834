-- uses: player_season_dataset
SELECT * FROM player_season_dataset
