-- uses: filled_seasons
SELECT season, player_id,
       fg / nullif(fga, 0) AS fg_percent,
       x3p / nullif(x3pa, 0) AS x3p_percent,
       x2p / nullif(x2pa, 0) AS x2p_percent,
       (fg + x3p / 2) / nullif(fga, 0) AS e_fg_percent,
       ft / nullif(fta, 0) AS ft_percent
FROM filled_seasons
