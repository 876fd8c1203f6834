-- uses: player_season_dataset
SELECT season, player_id, player, teams, traded, g, pts, pts_per_game FROM player_season_dataset
