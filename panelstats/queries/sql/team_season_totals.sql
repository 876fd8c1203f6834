-- uses: keyed_lines
SELECT season, team, team_name, playoffs, players, pts, top_scorer_id, top_scorer_pts,
       top_scorer_pts / nullif(pts, 0) AS top_scorer_share
FROM (
    SELECT season, team, count(*) AS players, sum(scored) AS pts, max(scored) AS top_scorer_pts,
           first(player_id ORDER BY scored DESC, player_id) FILTER (scored IS NOT NULL)
               AS top_scorer_id
    FROM (
        SELECT season, team, player_id, sum(pts) AS scored
        FROM keyed_lines WHERE team IS NOT NULL AND NOT is_subtotal GROUP BY ALL
    )
    GROUP BY season, team
)
LEFT JOIN (
    SELECT DISTINCT ON (season, abbreviation)
           season, clubs.team AS team_name, abbreviation AS team, playoffs
    FROM team_abbrev AS clubs WHERE lg = 'NBA' ORDER BY row_ord
) USING (season, team)
