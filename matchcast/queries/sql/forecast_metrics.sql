-- uses: forecast_games
SELECT season, count(*) AS n_games, avg(-ln(IF(y = 1, p, 1 - p))) AS logloss, avg((p - y) ^ 2) AS brier,
       sum(y * beaten) / nullif(sum(y) * sum(1 - y), 0) AS auc, avg(((p >= 0.5) = (y = 1))::INT) AS accuracy
FROM (
    SELECT *, sum(1 - y) OVER (PARTITION BY season ORDER BY p) - sum(1 - y) OVER (PARTITION BY season, p) / 2 AS beaten
    FROM (SELECT *, least(greatest(p_model, 1e-7), 1 - 1e-7) AS p FROM forecast_games)
    WHERE game_type = 'REG' AND y IS NOT NULL
)
GROUP BY season
