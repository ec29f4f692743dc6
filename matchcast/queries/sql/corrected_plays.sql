-- Each play as its latest pull shows it, and whether the first load had it.
SELECT *, bool_or(update_id IS NULL) OVER (PARTITION BY game_id, play_id) AS first_load
FROM (FROM play_updates UNION ALL BY NAME FROM plays)
QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY pulled_at DESC NULLS LAST, update_id DESC) = 1
