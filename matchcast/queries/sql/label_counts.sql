SELECT season, ((sign(home_score - away_score) + 1) / 2)::DOUBLE AS y_home, count(*) AS n_games
FROM schedules
WHERE game_type = 'REG'
GROUP BY ALL
