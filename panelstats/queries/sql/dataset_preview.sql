-- uses: player_season_dataset
SELECT row_number() OVER (ORDER BY season DESC, player NULLS LAST, player_id) AS position,
       season, player, age, team, mp_per_game, fga_per_game, pts_per_game
FROM player_season_dataset
QUALIFY position <= 25
