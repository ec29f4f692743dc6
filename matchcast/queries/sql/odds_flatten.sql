-- arg_max skips rows whose value is null.
-- uses: snapshots, quoted_outcomes
SELECT s.snapshot_id, s.event_id, s.fetched_at, s.commence_at, home_key, away_key,
       arg_max(home_price, place) AS home_moneyline, arg_max(away_price, place) AS away_moneyline,
       arg_max(spread, place) AS spread_line, arg_max(total, place) AS total_line
FROM snapshots s LEFT JOIN quoted_outcomes USING (snapshot_id)
GROUP BY ALL
