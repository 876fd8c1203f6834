-- The described sums, with the zeros of the early seasons in place.
-- uses: one_to_one_join era_zero_fill
SELECT sums.* REPLACE (x3p_filled AS x3p, x3pa_filled AS x3pa)
FROM one_to_one_join AS sums JOIN era_zero_fill USING (season, player_id)
