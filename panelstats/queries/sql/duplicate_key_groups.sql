SELECT season, player_id, count(*) AS row_count
FROM player_per_game
WHERE lg = 'NBA' AND season IS NOT NULL AND player_id IS NOT NULL
GROUP BY season, player_id
HAVING count(*) > 1
