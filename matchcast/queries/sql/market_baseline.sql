-- uses: canonical_games
SELECT split, count(*) AS n_games, avg(-ln(IF(y = 1, p, 1 - p))) AS logloss, avg((p - y) ^ 2) AS brier,
       sum(y * beaten) / nullif(sum(y) * sum(1 - y), 0) AS auc
FROM (
    SELECT *, sum(1 - y) OVER (PARTITION BY split ORDER BY p) - sum(1 - y) OVER (PARTITION BY split, p) / 2 AS beaten
    FROM (SELECT *, least(greatest(round(p_fair, 12), 1e-7), 1 - 1e-7) AS p FROM canonical_games)
    WHERE game_type = 'REG' AND y IS NOT NULL AND p_fair IS NOT NULL AND split IN ('valid', 'test')
)
GROUP BY split
