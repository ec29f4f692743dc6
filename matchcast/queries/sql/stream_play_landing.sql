SELECT season, week, count(*) AS n_plays, count(DISTINCT game_id) AS n_games,
       count(*) FILTER (
           regexp_full_match(game_date, '\d{4}-\d\d-\d\d')
           AND make_timestamp(epoch_us(published_at))::DATE - try_cast(game_date AS DATE) > 2
       ) AS n_late,
       max(published_at) AS last_published_at
FROM (SELECT DISTINCT * FROM plays)
GROUP BY season, week
