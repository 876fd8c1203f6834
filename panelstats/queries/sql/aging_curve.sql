-- uses: player_season_dataset
SELECT age, count(*) AS pairs, avg(change) AS mean_change, median(change) AS median_change,
       avg((change > 0)::INT) AS improved_share
FROM (
    SELECT age, pts_per_game - lag(pts_per_game) OVER career AS change
    FROM player_season_dataset
    WINDOW career AS (PARTITION BY player_id ORDER BY season)
    QUALIFY season = lag(season) OVER career + 1
)
WHERE age IS NOT NULL AND change IS NOT NULL
GROUP BY age
