-- uses: duplicate_key_groups
SELECT * FROM player_per_game SEMI JOIN duplicate_key_groups USING (season, player_id)
WHERE lg = 'NBA'
