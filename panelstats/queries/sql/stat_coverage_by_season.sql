-- uses: keyed_counts
SELECT season, stat, count(*) AS detail_rows, count(*) - count(value) AS missing_rows,
       CASE count(value) WHEN count(*) THEN 'complete' WHEN 0 THEN 'absent' ELSE 'partial' END
           AS status,
       min(if(count(value) > 0, season, NULL)) OVER (PARTITION BY stat) AS first_recorded_season
FROM keyed_counts
WHERE NOT is_subtotal
GROUP BY season, stat
