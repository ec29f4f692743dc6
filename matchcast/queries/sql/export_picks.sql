-- uses: forecast_games
SELECT game_id, season, week, home_team, away_team, p AS p_home_model, 1 - p AS p_away_model,
       round_even(100 * p, 1) AS home_prob_pct, round_even(100 * (1 - p), 1) AS away_prob_pct,
       IF(p >= 0.5, home_team, away_team) AS winner_pred, 2 * abs(p - 0.5) AS confidence,
       round_even(home, 1) AS pred_home_score, round_even(away, 1) AS pred_away_score,
       round_even(margin, 1) AS pred_margin, round_even(home + away, 1) AS pred_total,
       IF(p >= 0.65 AND margin < 0 OR p <= 0.35 AND margin > 0, 'DISAGREE', '') AS consistency_flag
FROM (
    SELECT *, p_served AS p, IF(isfinite(home_points), home_points, 23) AS home,
           IF(isfinite(away_points), away_points, 21) AS away, home - away + 3 * (p - 0.5) AS margin
    FROM forecast_games
)
