-- uses: player_season_dataset
SELECT season, player_id, pts_per_game, avg(pts_per_game) OVER peers AS season_mean,
       if(min(pts_per_game) OVER peers < max(pts_per_game) OVER peers,
          (pts_per_game - season_mean) / stddev_samp(pts_per_game) OVER peers, NULL) AS z_score,
       cume_dist() OVER (peers ORDER BY pts_per_game) AS share_at_or_below
FROM player_season_dataset
WHERE pts_per_game IS NOT NULL
WINDOW peers AS (PARTITION BY season)
