WITH winners AS (
    SELECT * FROM (FROM schedule_updates UNION ALL BY NAME FROM schedules)
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY pulled_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT w.game_id,
       CASE WHEN s.game_id IS NULL THEN 'inserted' WHEN update_id IS NULL THEN 'kept' ELSE 'updated' END AS action,
       update_id, w.season, w.week, w.gameday, w.home_team, w.away_team, w.home_score, w.away_score,
       ((sign(w.home_score - w.away_score) + 1) / 2)::DOUBLE AS y_home,
       coalesce(s.home_moneyline, w.home_moneyline) AS home_moneyline,
       coalesce(s.away_moneyline, w.away_moneyline) AS away_moneyline,
       coalesce(s.spread_line, w.spread_line) AS spread_line,
       coalesce(s.total_line, w.total_line) AS total_line
FROM winners w LEFT JOIN schedules s ON s.game_id = w.game_id
