-- Each event's latest snapshot, flattened.
-- uses: odds_flatten
SELECT *, count(*) OVER (PARTITION BY event_id) AS n_snapshots
FROM odds_flatten
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY fetched_at DESC, snapshot_id DESC) = 1
