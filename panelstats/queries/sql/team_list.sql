-- uses: keyed_lines
SELECT season, player_id,
       coalesce(string_agg(DISTINCT team, '|' ORDER BY team) FILTER (NOT is_subtotal), '') AS teams,
       count(DISTINCT team) FILTER (NOT is_subtotal) AS team_count,
       team_count > 1 AS traded
FROM keyed_lines
GROUP BY season, player_id
