-- uses: modelled_games, team_week_features, matchup_features
SELECT game_id,
       coalesce(h.exp_rate_l8, 0) + coalesce(a.exp_rate_l8, 0) AS explosive_reliance_sum,
       coalesce(h.epa_sd_l8, 0) + coalesce(a.epa_sd_l8, 0) AS volatility_sum,
       coalesce(h.fum_luck_l8, 0) - coalesce(a.fum_luck_l8, 0) AS turnover_luck_gap,
       greatest(volatility_sum, 0) + abs(turnover_luck_gap) + coalesce(abs(momentum_mismatch_pass), 0)
           + coalesce(abs(momentum_mismatch_rush), 0) + coalesce(abs(pressure_mismatch), 0) AS upset_propensity
FROM modelled_games g
JOIN matchup_features USING (game_id)
LEFT JOIN team_week_features h ON (h.season, h.week, h.team) = (g.season, g.week, home_team)
LEFT JOIN team_week_features a ON (a.season, a.week, a.team) = (g.season, g.week, away_team)
