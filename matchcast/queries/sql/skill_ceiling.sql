-- uses: forecast_games
WITH games AS (
    SELECT split, y, least(greatest(p_model, 1e-6), 1 - 1e-6) AS p, least(greatest(p_market, 1e-6), 1 - 1e-6) AS m,
           least(greatest(avg(y) OVER (PARTITION BY split), 1e-6), 1 - 1e-6) AS b
    FROM forecast_games
    WHERE game_type = 'REG' AND y IS NOT NULL AND p_market IS NOT NULL AND split IN ('valid', 'test')
)
SELECT split, count(*) AS n_games,
       avg((p - y) ^ 2) AS brier_model, avg((m - y) ^ 2) AS brier_market, avg(y) * (1 - avg(y)) AS brier_base,
       avg(-ln(IF(y = 1, p, 1 - p))) AS logloss_model,
       avg(-ln(IF(y = 1, m, 1 - m))) AS logloss_market,
       avg(-ln(IF(y = 1, b, 1 - b))) AS logloss_base,
       1 - brier_model / nullif(brier_base, 0) AS brier_skill,
       CASE WHEN brier_market < brier_base THEN (brier_base - brier_model) / (brier_base - brier_market) END
           AS efficiency_brier,
       CASE WHEN logloss_market < logloss_base THEN (logloss_base - logloss_model) / (logloss_base - logloss_market) END
           AS efficiency_logloss,
       avg(-m * ln(m) - (1 - m) * ln(1 - m)) AS market_entropy
FROM games
GROUP BY split
