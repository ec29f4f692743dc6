-- Scrimmage plays with all their columns, their flags and the clock they used.
-- uses: canonical_plays
SELECT *,
       (play_type = 'pass')::INT AS is_pass,
       coalesce(down = 3, false)::INT AS is_d3,
       coalesce(play_type = 'pass' AND (yards_gained >= 20 OR air_yards >= 20), false)::INT AS exp_pass,
       coalesce(play_type = 'run' AND yards_gained >= 10, false)::INT AS exp_run,
       coalesce(IF(count(wp) OVER () > 0, wp BETWEEN 0.2 AND 0.8, abs(coalesce(score_differential, 0)) <= 7),
                false)::INT AS is_close,
       coalesce(IF(count(wp) OVER () > 0, wp >= 0.9, score_differential >= 14), false)::INT AS is_lead,
       coalesce(score_differential <= -7, false)::INT AS is_trail,
       coalesce(trim(motion, E' \t\r\n') <> '', false)::INT AS has_motion,
       coalesce(lower(offense_formation) LIKE '%shotgun%', false)::INT AS is_shotgun,
       coalesce(lower(offense_formation) LIKE '%under center%', false)::INT AS is_under_center,
       coalesce(sack, 0) + coalesce(qb_hit, 0) + coalesce(pressure, 0) AS pressure_events,
       greatest(lag(game_seconds_remaining) OVER (PARTITION BY game_id ORDER BY play_id) - game_seconds_remaining, 0)
           AS play_sec
FROM canonical_plays
WHERE play_type IN ('pass', 'run')
  AND coalesce(qb_kneel, 0) = 0 AND coalesce(qb_spike, 0) = 0 AND coalesce(two_point_attempt, 0) = 0
