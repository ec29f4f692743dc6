-- uses: canonical_games
SELECT split, target, count(*) AS n_games, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM (
    SELECT split, unnest(['home', 'away', 'margin']) AS target,
           unnest([home_points - home_score, away_points - away_score,
                   (home_points - away_points) - (home_score - away_score)]) AS miss
    FROM canonical_games JOIN outside_forecasts USING (game_id)
    WHERE game_type = 'REG' AND y IS NOT NULL AND split IS NOT NULL
)
WHERE isfinite(miss)
GROUP BY split, target
