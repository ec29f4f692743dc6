-- uses: quoted_outcomes, attach_market_lines, canonical_games
WITH quotes AS (
    SELECT event_id, bookmaker, fetched_at, snapshot_id, entry_no,
           arg_max(home_price, place) AS home, arg_max(away_price, place) AS away
    FROM quoted_outcomes
    WHERE bookmaker IS NOT NULL AND fetched_at < commence_at
    GROUP BY ALL
),
closing AS (
    SELECT bookmaker, y,
           IF(home < 0, -home / (100 - home), 100 / (home + 100)) AS p_home,
           IF(away < 0, -away / (100 - away), 100 / (away + 100)) AS p_away,
           least(greatest(p_home / (p_home + p_away), 1e-7), 1 - 1e-7) AS p
    FROM quotes JOIN attach_market_lines USING (event_id) JOIN canonical_games USING (game_id)
    WHERE home + away IS NOT NULL AND game_type = 'REG' AND y IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY game_id, bookmaker ORDER BY fetched_at DESC, snapshot_id DESC, entry_no DESC
    ) = 1
)
SELECT bookmaker, count(*) AS n_games, avg(-ln(IF(y = 1, p, 1 - p))) AS logloss, avg((p - y) ^ 2) AS brier,
       avg(p_home + p_away - 1) AS overround
FROM closing
GROUP BY bookmaker
