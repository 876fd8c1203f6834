SELECT *, count(*) OVER (PARTITION BY usual_name) - 1 AS namesakes
FROM (
    SELECT player_id, first(player ORDER BY uses DESC, player) AS usual_name, count(*) AS spellings
    FROM (SELECT player_id, player, count(*) AS uses FROM player_totals GROUP BY ALL)
    WHERE player_id IS NOT NULL AND player IS NOT NULL
    GROUP BY player_id
)
QUALIFY spellings > 1 OR namesakes > 0
