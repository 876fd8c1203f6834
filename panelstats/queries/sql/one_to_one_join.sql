-- uses: player_season_metadata counting_stat_totals
SELECT * FROM player_season_metadata JOIN counting_stat_totals USING (season, player_id)
