-- uses: profiled_values
WITH dated AS (
    SELECT floor(season / 10)::BIGINT * 10 AS decade, feature, value FROM profiled_values
), levels AS (
    SELECT decade, feature, count(value) AS value_count,
           avg((value IS NULL)::INT) AS missing_share, avg(value) AS mean
    FROM dated GROUP BY ALL
), gaps AS (
    SELECT decade, feature,
           abs(sum(coalesce(own, 0)) OVER so_far / nullif(value_count, 0)
               - sum(every) OVER so_far / sum(every) OVER (PARTITION BY decade, feature)) AS gap
    FROM levels
    JOIN (SELECT feature, value, count(*) AS every FROM dated WHERE value IS NOT NULL GROUP BY ALL)
        USING (feature)
    LEFT JOIN (SELECT *, count(*) AS own FROM dated GROUP BY ALL) USING (decade, feature, value)
    WINDOW so_far AS (PARTITION BY decade, feature ORDER BY value)
)
SELECT *
FROM levels
LEFT JOIN (SELECT decade, feature, max(gap) AS distance FROM gaps GROUP BY ALL)
    USING (decade, feature)
