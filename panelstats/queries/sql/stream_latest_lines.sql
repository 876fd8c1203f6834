-- uses: winning_messages
SELECT season, lg, player_id, team, update_id, published_at, op = 'delete' AS deleted,
       g, mp, pts, versions
FROM winning_messages
