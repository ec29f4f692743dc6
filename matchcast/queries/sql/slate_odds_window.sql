-- uses: canonical_games, latest_events
SELECT *, (SELECT count(*) FROM latest_events WHERE commence_at BETWEEN window_start AND window_end) AS n_events
FROM (
    SELECT season, week,
           to_timestamp(epoch(coalesce(min(game_date) - 2, DATE '2025-11-05' - 10))) AS window_start,
           to_timestamp(epoch(coalesce(max(game_date) + 2, DATE '2025-11-05' + 20))) AS window_end,
           count(*) AS n_games
    FROM canonical_games GROUP BY season, week
)
