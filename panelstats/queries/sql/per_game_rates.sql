-- uses: filled_seasons
SELECT season, player_id,
       COLUMNS('^(gs|mp|fga?|x[23]pa?|fta?|[odt]rb|ast|stl|blk|tov|pf|pts)$') / nullif(g, 0)
           AS "\1_per_game"
FROM filled_seasons
