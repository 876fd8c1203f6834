-- uses: keyed_lines
SELECT season, player_id,
       sum(COLUMNS('^(gs?|mp|fga?|x[23]pa?|fta?|[odt]rb|ast|stl|blk|tov|pf|pts|trp_dbl)$'))
FROM keyed_lines
WHERE NOT is_subtotal
GROUP BY season, player_id
