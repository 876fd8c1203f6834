-- uses: counting_stat_totals
SELECT season, player_id, x3p, x3pa,
       if(season < 1980 AND x3p IS NULL, 0, x3p) AS x3p_filled,
       if(season < 1980 AND x3pa IS NULL, 0, x3pa) AS x3pa_filled
FROM counting_stat_totals
