-- Each feature of each row of the split, filled and standardized.
-- uses: split_values feature_statistics
SELECT season, player_id, split, pts_per_game, feature, direct_scoring,
       coalesce(value, median) AS filled, (filled - mean) / scale AS standardized
FROM split_values JOIN feature_statistics USING (feature)
