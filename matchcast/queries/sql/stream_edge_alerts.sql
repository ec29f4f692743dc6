-- uses: odds_flatten, named_games, forecast_games
WITH pairs AS (
    SELECT snapshot_id, g.game_id, fetched_at,
           IF(o.home_moneyline < 0, -o.home_moneyline / (100 - o.home_moneyline),
              100 / (o.home_moneyline + 100)) AS home,
           IF(o.away_moneyline < 0, -o.away_moneyline / (100 - o.away_moneyline),
              100 / (o.away_moneyline + 100)) AS away,
           coalesce(home / (home + away), 1 / (1 + exp(o.spread_line / 6))) AS m,
           least(greatest(ln(p_served / (1 - p_served)), -2.5), 2.5) AS u
    FROM odds_flatten o
    JOIN named_games g USING (home_key, away_key)
    JOIN forecast_games f USING (game_id)
    WHERE fetched_at < commence_at AND abs(make_timestamp(epoch_us(commence_at))::DATE - g.game_date) <= 2
),
blended AS (
    SELECT *, 0.9225 * ln(m / (1 - m)) + 0.0339 AS calibrated, 1 / (1 + exp(-calibrated)) AS p_market_cal,
           least(greatest(calibrated, -2.5), 2.5) AS v,
           0.96 / (1 + exp(-(1.7903 * (u - 0.1744) / 1.8961 + 0.305 * (v - 0.2208) / 0.7376 + 0.3532)))
               + 0.04 * p_market_cal AS p_final
    FROM pairs
)
SELECT snapshot_id, game_id, fetched_at, p_market_cal, p_final, p_final - p_market_cal AS edge
FROM blended
WHERE p_market_cal BETWEEN 0.1 AND 0.9 AND p_final BETWEEN 0.1 AND 0.9 AND abs(edge) BETWEEN 0.05 AND 0.2
