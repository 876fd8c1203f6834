-- uses: line_kinds subtotal_reconciliation
SELECT season, player_id,
       CASE WHEN detail_rows = 0 THEN 'waiting' WHEN cells > 0 THEN 'mismatch' ELSE 'match' END
           AS status,
       subtotal_rows, detail_rows, coalesce(cells, 0) AS mismatched_cells
FROM line_kinds
LEFT JOIN (SELECT season, player_id, count(*) AS cells FROM subtotal_reconciliation GROUP BY ALL)
    USING (season, player_id)
WHERE subtotal_rows > 0
