-- Each line's newest message, and its number of distinct messages.
SELECT *, count(*) OVER line AS versions
FROM (SELECT DISTINCT * FROM totals_updates)
WHERE season IS NOT NULL AND lg IS NOT NULL AND player_id IS NOT NULL AND team IS NOT NULL
WINDOW line AS (PARTITION BY season, lg, player_id, team)
QUALIFY row_number() OVER (line ORDER BY published_at DESC, update_id DESC) = 1
