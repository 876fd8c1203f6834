-- The league's lines that have a whole key, with their kind.
SELECT *, coalesce(regexp_full_match(team, '[0-9]+TM'), false) AS is_subtotal
FROM player_totals
WHERE lg = 'NBA' AND season IS NOT NULL AND player_id IS NOT NULL
