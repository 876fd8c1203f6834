SELECT * FROM player_totals WHERE lg = 'NBA'
