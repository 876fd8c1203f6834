-- uses: player_season_dataset
SELECT season, player_id, player, teams, g, pts_per_game,
       rank() OVER (PARTITION BY season ORDER BY pts_per_game DESC) AS rank
FROM player_season_dataset
WHERE pts_per_game IS NOT NULL
QUALIFY rank <= 10
