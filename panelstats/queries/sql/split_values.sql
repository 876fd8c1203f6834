-- Each feature of each row of the split as a row.
-- uses: profiled_values train_test_split
SELECT * EXCLUDE (target)
FROM train_test_split JOIN profiled_values USING (season, player_id)
WHERE feature <> 'pts_per_game'
