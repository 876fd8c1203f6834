-- uses: player_season_dataset league_filter line_kinds subtotal_reconciliation
SELECT '2026-04-30' AS snapshot_date,
       (SELECT count(*) FROM player_totals) AS raw_rows,
       (SELECT count(*) FROM league_filter) AS nba_rows,
       count(*) AS processed_rows, min(season) AS season_min, max(season) AS season_max,
       count(DISTINCT (season, player_id)) AS unique_player_seasons,
       count(*) FILTER (traded) AS traded_player_seasons,
       count(*) - count(pts_per_game) AS rows_with_missing_target,
       (SELECT count(*) FROM league_filter WHERE regexp_full_match(team, '[0-9]+TM'))
           AS supplied_multi_team_total_rows,
       (SELECT coalesce(sum(subtotal_rows), 0)::BIGINT FROM line_kinds WHERE detail_rows > 0)
           AS manual_total_rows_compared,
       (SELECT coalesce(string_agg(stat || '=' || cells, ',' ORDER BY stat), '')
        FROM (SELECT stat, count(*) AS cells FROM subtotal_reconciliation GROUP BY stat))
           AS counting_stat_mismatch_columns,
       (SELECT count(*) FROM subtotal_reconciliation) AS counting_stat_mismatch_total
FROM player_season_dataset
