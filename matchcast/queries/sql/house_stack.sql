-- Forecast games under the house blend's market calibration and stack, before any clamping.
-- uses: forecast_games, market_probability
SELECT f.*,
       1 / (1 + exp(-(0.9225 * market_logit + 0.0339))) AS p_market_cal,
       least(greatest(z / 1.8841, -2.5), 2.5) AS u,
       IF(p_market_cal IS NULL, NULL, least(greatest(ln(p_market_cal / (1 - p_market_cal)), -2.5), 2.5)) AS v,
       1 / (1 + exp(-(1.7903 * (u - 0.1744) / 1.8961 + 0.305 * (v - 0.2208) / 0.7376 + 0.3532))) AS p_stack
FROM forecast_games f JOIN market_probability USING (game_id)
