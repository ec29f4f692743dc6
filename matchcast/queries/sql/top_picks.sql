-- uses: forecast_games
SELECT season, week,
       (row_number() OVER (PARTITION BY season, week ORDER BY least(abs(z) / 1.8841, ln(49)) DESC, game_id))::INT
           AS pick_rank,
       game_id, IF(p_served >= 0.5, home_team, away_team) AS winner_pred, 2 * abs(p_served - 0.5) AS confidence
FROM forecast_games
QUALIFY pick_rank <= 10
