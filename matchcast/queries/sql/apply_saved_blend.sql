-- uses: house_stack
SELECT game_id, season, week, p_served AS p_home_model, p_market_cal,
       IF(p_stack IS NULL, NULL, least(greatest(p_stack, 0.02), 0.98)) AS p_meta,
       least(greatest(coalesce(0.96 * p_stack + 0.04 * p_market_cal, p_served), 0.02), 0.98) AS p_final,
       p_final - p_market_cal AS edge
FROM house_stack
