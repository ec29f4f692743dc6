SELECT game_id, max(play_id) AS last_play_id,
       last(total_home_score ORDER BY play_id) FILTER (total_home_score IS NOT NULL) AS home_score,
       last(total_away_score ORDER BY play_id) FILTER (total_away_score IS NOT NULL) AS away_score,
       last(game_seconds_remaining ORDER BY play_id) FILTER (game_seconds_remaining IS NOT NULL) AS seconds_remaining
FROM plays
GROUP BY game_id
