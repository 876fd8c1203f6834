-- uses: keyed_counts
SELECT row_ord, stat, season, player_id, team, value AS supplied, manual
FROM keyed_counts
JOIN (
    SELECT season, player_id, stat, sum(value) AS manual
    FROM keyed_counts WHERE NOT is_subtotal GROUP BY ALL
) USING (season, player_id, stat)
WHERE is_subtotal
  AND ((value IS NULL) <> (manual IS NULL) OR abs(value - manual) > 1e-8 + 1e-5 * abs(manual))
