-- uses: train_test_split
SELECT unnest(['full', 'no_direct_scoring']) AS feature_set_key, *
FROM (
    SELECT season, player_id, split, pts_per_game AS actual_pts_per_game,
           avg(pts_per_game) FILTER (split = 'train') OVER () AS predicted_pts_per_game,
           actual_pts_per_game - predicted_pts_per_game AS residual
    FROM train_test_split
)
