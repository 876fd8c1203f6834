SELECT * FROM player_totals
