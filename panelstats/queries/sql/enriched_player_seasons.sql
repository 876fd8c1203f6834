-- uses: player_season_dataset
SELECT season, player_id, seasons.player, pts_per_game, experience,
       per, ts_percent, usg_percent, ws, bpm, vorp, height_in, weight_lb, birth_date, colleges
FROM player_season_dataset AS seasons
LEFT JOIN (
    SELECT DISTINCT ON (season, player_id) * FROM player_season_info WHERE lg = 'NBA'
    ORDER BY regexp_full_match(coalesce(team, ''), '[0-9]+TM') DESC, row_ord
) USING (season, player_id)
LEFT JOIN (
    SELECT DISTINCT ON (season, player_id) * FROM player_advanced WHERE lg = 'NBA'
    ORDER BY regexp_full_match(coalesce(team, ''), '[0-9]+TM') DESC, row_ord
) USING (season, player_id)
LEFT JOIN (SELECT DISTINCT ON (player_id) * FROM player_career_info ORDER BY row_ord)
    USING (player_id)
