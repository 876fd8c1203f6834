WITH ours AS (
    SELECT unnest(['player_per_game', 'player_season_info', 'player_advanced', 'player_shooting'])
               AS table_name, *
    FROM (SELECT season, lg, player_id, team, count(*) AS here FROM player_totals GROUP BY ALL)
), theirs AS (
    SELECT *, count(*) AS there
    FROM (
        SELECT 'player_per_game' AS table_name, season, lg, player_id, team FROM player_per_game
        UNION ALL SELECT 'player_season_info', season, lg, player_id, team FROM player_season_info
        UNION ALL SELECT 'player_advanced', season, lg, player_id, team FROM player_advanced
        UNION ALL SELECT 'player_shooting', season, lg, player_id, team FROM player_shooting
    )
    GROUP BY ALL
)
SELECT table_name, season,
       count(*) FILTER (here * there = 1) AS one_to_one,
       count(*) FILTER (here * there > 1) AS repeated,
       count(*) FILTER (there IS NULL) AS only_in_totals,
       count(*) FILTER (here IS NULL) AS only_in_other
FROM ours FULL JOIN theirs USING (table_name, season, lg, player_id, team)
WHERE season IS NOT NULL AND lg IS NOT NULL AND player_id IS NOT NULL AND team IS NOT NULL
GROUP BY table_name, season
