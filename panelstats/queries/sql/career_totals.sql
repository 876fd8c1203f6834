-- uses: player_season_dataset
SELECT player_id, arg_max(player, season) AS player, count(*) AS seasons,
       min(season) AS first_season, max(season) AS last_season,
       count(*) FILTER (traded) AS traded_seasons,
       sum(g) AS g, sum(mp) AS mp, sum(pts) AS pts, sum(trb) AS trb, sum(ast) AS ast,
       sum(pts) FILTER (rate IS NOT NULL) / nullif(sum(g) FILTER (rate IS NOT NULL), 0)
           AS pts_per_game,
       first(season ORDER BY rate DESC, season) FILTER (rate IS NOT NULL) AS best_season,
       max(rate) AS best_pts_per_game
FROM (SELECT * RENAME (pts_per_game AS rate) FROM player_season_dataset)
GROUP BY player_id
