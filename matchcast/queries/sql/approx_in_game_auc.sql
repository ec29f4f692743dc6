-- uses: plays_with_results
SELECT quarter, sum(y)::BIGINT AS n_won, sum(1 - y)::BIGINT AS n_lost,
       sum(y * beaten) / nullif(n_won * n_lost, 0) AS auc
FROM (
    SELECT *, sum(1 - y) OVER (PARTITION BY quarter ORDER BY wp)
              - sum(1 - y) OVER (PARTITION BY quarter, wp) / 2 AS beaten
    FROM (
        SELECT *, least(greatest(5 - ceil(game_seconds_remaining / 900), 1), 4)::INT AS quarter FROM plays_with_results
    )
    WHERE game_seconds_remaining IS NOT NULL
)
GROUP BY quarter
