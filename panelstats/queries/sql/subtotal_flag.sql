SELECT row_ord, season, player_id, team,
       coalesce(regexp_full_match(team, '[0-9]+TM'), false) AS is_subtotal
FROM player_totals
