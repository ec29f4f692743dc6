-- uses: latest_events
SELECT event_id, snapshot_id, fetched_at, n_snapshots, home_moneyline, away_moneyline, spread_line, total_line
FROM latest_events
