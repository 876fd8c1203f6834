-- Per key, its number of lines of each kind and its first subtotal's label.
-- uses: keyed_lines
SELECT season, player_id, arg_min(team, row_ord) FILTER (is_subtotal) AS label,
       count(*) FILTER (NOT is_subtotal) AS detail_rows,
       count(*) FILTER (is_subtotal) AS subtotal_rows
FROM keyed_lines
GROUP BY season, player_id
