-- uses: house_stack
SELECT season,
       (row_number() OVER (PARTITION BY season ORDER BY abs(p_stack - p_market_cal) DESC, game_id))::INT AS edge_rank,
       game_id, week, p_market_cal, p_model, p_stack AS p_meta, p_stack - p_market_cal AS edge
FROM house_stack
WHERE p_market_cal BETWEEN 0.1 AND 0.9 AND p_stack BETWEEN 0.1 AND 0.9 AND abs(edge) BETWEEN 0.05 AND 0.3
QUALIFY edge_rank <= 10
