-- uses: keyed_lines
SELECT season, player_id, arg_min(player, row_ord) AS player, arg_min(age, row_ord) AS age,
       arg_min(pos, row_ord) AS pos, arg_min(team, row_ord) AS team
FROM keyed_lines
GROUP BY season, player_id
