-- uses: line_kinds
SELECT season, player_id,
       CASE WHEN detail_rows = 0 THEN 'no_details'
            WHEN subtotal_rows > 1 THEN 'several_subtotals'
            WHEN subtotal_rows = 0 AND detail_rows > 1 THEN 'no_subtotal'
            WHEN label <> detail_rows || 'TM' THEN 'wrong_label' END AS problem,
       label, detail_rows, subtotal_rows
FROM line_kinds
WHERE problem IS NOT NULL
