-- uses: duplicate_key_groups multi_row_members prefer_subtotal_rows
SELECT count(*) AS row_count, min(season) AS season_min, max(season) AS season_max,
       count(DISTINCT (season, player_id)) AS unique_player_seasons,
       (SELECT count(*) FROM duplicate_key_groups) AS multi_row_player_seasons,
       (SELECT count(*) FROM multi_row_members) AS rows_in_multi_row_groups,
       (SELECT count(*) FROM prefer_subtotal_rows) AS one_row_after_total_selection,
       coalesce(string_agg(DISTINCT team, ',' ORDER BY team)
                    FILTER (regexp_full_match(team, '[0-9]+TM')), '') AS multi_team_labels
FROM player_per_game
WHERE lg = 'NBA'
