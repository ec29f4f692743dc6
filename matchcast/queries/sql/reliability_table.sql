-- uses: forecast_games
SELECT season, floor(10 * p)::INT AS bin, count(*) AS n_games, avg(p) AS avg_p, avg(y) AS frac_pos
FROM (SELECT *, 1 / (1 + exp(-z)) AS p FROM forecast_games)
WHERE game_type = 'REG' AND y IS NOT NULL
GROUP BY ALL
