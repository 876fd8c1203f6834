-- uses: prefer_subtotal_rows player_season_dataset
SELECT stat, count(supplied - recomputed) AS compared,
       count(*) FILTER (abs(supplied - recomputed) > 0.050001) AS mismatches,
       count(*) FILTER ((supplied IS NULL) <> (recomputed IS NULL)) AS one_sided,
       max(abs(supplied - recomputed)) AS max_gap
FROM (FROM prefer_subtotal_rows
      UNPIVOT INCLUDE NULLS (supplied FOR stat IN (COLUMNS('_per_game$'))))
JOIN (FROM player_season_dataset
      UNPIVOT INCLUDE NULLS (recomputed FOR stat IN (COLUMNS('_per_game$'))))
    USING (season, player_id, stat)
GROUP BY stat
