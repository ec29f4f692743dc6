-- uses: forecast_games
SELECT season, week, count(*) AS n_games,
       quantile_cont(p_served, 0.01) AS p01, quantile_cont(p_served, 0.1) AS p10, quantile_cont(p_served, 0.5) AS p50,
       quantile_cont(p_served, 0.9) AS p90, quantile_cont(p_served, 0.99) AS p99
FROM forecast_games
GROUP BY season, week
