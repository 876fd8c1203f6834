-- uses: player_season_dataset
SELECT season, player_id,
       if(row_number() OVER (ORDER BY md5('42|' || season || '|' || player_id), season, player_id)
              <= ceil(count(*) OVER () / 5), 'test', 'train') AS split,
       pts_per_game
FROM player_season_dataset
WHERE pts_per_game IS NOT NULL
