WITH dated AS (
    SELECT 'schedules' AS feed, season, week, gameday AS day_text FROM schedules
    UNION ALL SELECT 'plays', season, week, game_date FROM plays
    UNION ALL SELECT 'injuries', season, week, make_timestamp(epoch_us(date_modified))::DATE::TEXT FROM injuries
),
days AS (
    SELECT *, CASE WHEN regexp_full_match(day_text, '\d{4}-\d\d-\d\d') THEN try_cast(day_text AS DATE) END AS day
    FROM dated
),
expected AS (
    SELECT unnest(['schedules', 'plays', 'injuries']) AS feed, season::INT AS season FROM range(2018, 2026) t(season)
)
SELECT feed, season, IF(count(week) > 0, 'loaded', 'missing') AS status, count(week) AS n_rows,
       count(DISTINCT week) AS n_weeks, min(day) AS first_date, max(day) AS last_date
FROM expected LEFT JOIN days USING (feed, season)
GROUP BY feed, season
