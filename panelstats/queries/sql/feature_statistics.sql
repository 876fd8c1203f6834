-- uses: split_values
SELECT feature, regexp_matches(feature, '^(fg|x3p|ft)') AS direct_scoring,
       count(*) - count(value) AS missing_count, median, avg(coalesce(value, median)) AS mean,
       if(min(value) = max(value), 1, stddev_pop(coalesce(value, median))) AS scale
FROM (
    SELECT *, median(value) OVER (PARTITION BY feature) AS median
    FROM split_values WHERE split = 'train'
)
GROUP BY feature, median
