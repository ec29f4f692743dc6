-- For a schedule that has scores; the tests cover the fallback to the plays with rows of their own.
-- uses: modelled_games, id_vocabularies, game_environment
SELECT game_id, season, week, home_team, away_team, home_qb_id, away_qb_id, home_coach, away_coach,
       greatest((SELECT idx FROM id_vocabularies WHERE domain = 'team' AND token = home_team), 1) AS home_team_id,
       greatest((SELECT idx FROM id_vocabularies WHERE domain = 'team' AND token = away_team), 1) AS away_team_id,
       greatest((SELECT idx FROM id_vocabularies WHERE domain = 'qb' AND token = home_qb_id), 1) AS home_qb_idx,
       greatest((SELECT idx FROM id_vocabularies WHERE domain = 'qb' AND token = away_qb_id), 1) AS away_qb_idx,
       greatest((SELECT idx FROM id_vocabularies WHERE domain = 'coach' AND token = home_coach), 1) AS home_coach_idx,
       greatest((SELECT idx FROM id_vocabularies WHERE domain = 'coach' AND token = away_coach), 1) AS away_coach_idx,
       (coalesce(home_rest, 0) - coalesce(away_rest, 0))::DOUBLE AS rest_diff,
       coalesce(div_game, 0) AS is_div,
       is_prime,
       coalesce(g.temp, median(g.temp) OVER ()) AS temp,
       coalesce(wind, median(wind) OVER ()) AS wind,
       roof, surface, y::DOUBLE AS y_home, home_score, away_score,
       home_score - away_score AS margin,
       home_score + away_score AS total_points
FROM modelled_games g JOIN game_environment USING (game_id)
