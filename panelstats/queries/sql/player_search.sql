-- uses: player_season_dataset
SELECT season, player_id, player, age, pos, team, teams, g, mp_per_game, fga_per_game, fg_percent,
       fta_per_game, trb_per_game, ast_per_game, pts_per_game
FROM player_season_dataset
WHERE regexp_matches(player, '^vor|ŠK[IA]Ć', 'i')
