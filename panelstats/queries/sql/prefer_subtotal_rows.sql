SELECT * FROM player_per_game
WHERE lg = 'NBA'
QUALIFY count(*) OVER (PARTITION BY season, player_id) = 1 OR regexp_full_match(team, '[0-9]+TM')
