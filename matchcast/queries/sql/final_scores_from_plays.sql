-- uses: stream_live_scores
SELECT coalesce(p.game_id, s.game_id) AS game_id,
       p.home_score AS plays_home_score, p.away_score AS plays_away_score, s.home_score, s.away_score,
       CASE WHEN s.game_id IS NULL THEN 'unscheduled'
            WHEN p.home_score + p.away_score IS NULL THEN 'no_play_score'
            WHEN s.home_score + s.away_score IS NULL THEN 'no_schedule_score'
            WHEN p.home_score = s.home_score AND p.away_score = s.away_score THEN 'agree'
            ELSE 'differ' END AS status
FROM stream_live_scores p FULL JOIN schedules s ON p.game_id = s.game_id
