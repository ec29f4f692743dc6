-- Games with a finite outside forecast, and its calibrated and served probabilities.
-- uses: canonical_games
SELECT g.*, home_logit AS z, home_points, away_points,
       1 / (1 + exp(-z / 1.8841)) AS p_model,
       least(greatest(p_model, 0.02), 0.98) AS p_served
FROM canonical_games g JOIN outside_forecasts USING (game_id)
WHERE isfinite(home_logit)
