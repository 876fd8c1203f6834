-- uses: winning_messages
SELECT 'snapshot' AS origin, * RENAME (row_ord AS source_id)
FROM player_totals ANTI JOIN winning_messages USING (season, lg, player_id, team)
UNION ALL
SELECT 'update', * EXCLUDE (published_at, received_at, op, versions)
FROM winning_messages
WHERE op <> 'delete'
