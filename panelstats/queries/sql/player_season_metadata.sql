-- uses: keyed_lines team_list
SELECT *
FROM (
    SELECT season, player_id, arg_min(player, row_ord) AS player, 'NBA' AS lg,
           arg_min(age, row_ord) AS age, arg_min(pos, row_ord) AS pos,
           arg_min(team, row_ord) AS team
    FROM (
        SELECT * FROM keyed_lines
        QUALIFY is_subtotal = bool_or(is_subtotal) OVER (PARTITION BY season, player_id)
    )
    GROUP BY season, player_id
)
JOIN team_list USING (season, player_id)
JOIN (
    SELECT season, player_id, count(*) AS source_rows,
           count(*) FILTER (NOT is_subtotal) AS source_team_rows,
           bool_or(is_subtotal) AS source_total_row_present
    FROM keyed_lines
    GROUP BY season, player_id
) USING (season, player_id)
