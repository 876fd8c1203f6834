-- uses: filled_seasons per_game_rates shooting_percentages
SELECT *
FROM filled_seasons
JOIN per_game_rates USING (season, player_id)
JOIN shooting_percentages USING (season, player_id)
