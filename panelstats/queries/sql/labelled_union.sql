-- uses: train_test_split
SELECT season, player_id, pts_per_game, if(split = 'test', 'held_out', 'fitted') AS "use"
FROM train_test_split
