-- uses: apply_saved_blend, canonical_games
SELECT b.season, count(*) AS n_overlays, count(y) AS n_settled,
       count(*) FILTER (y = (edge > 0)::INT) AS n_won,
       n_won / nullif(n_settled, 0) AS hit_rate,
       avg(IF(edge > 0, p_market_cal, 1 - p_market_cal)) FILTER (y IS NOT NULL) AS market_expected,
       avg(IF(edge > 0, p_final, 1 - p_final)) FILTER (y IS NOT NULL) AS blend_expected
FROM apply_saved_blend b JOIN canonical_games USING (game_id)
WHERE p_market_cal BETWEEN 0.1 AND 0.9 AND p_final BETWEEN 0.1 AND 0.9 AND abs(edge) BETWEEN 0.05 AND 0.2
GROUP BY b.season
