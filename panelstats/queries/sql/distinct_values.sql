SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) AS position,
       count(*) AS row_count, min(season) AS first_season, max(season) AS last_season
FROM player_totals UNPIVOT (value FOR column_name IN (lg, team, pos))
GROUP BY column_name, value
