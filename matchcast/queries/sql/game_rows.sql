-- uses: games_core, game_environment, side_features, matchup_features, upset_propensity
WITH sides AS (SELECT * EXCLUDE (k_fg4055_rate_l8) FROM side_features)
SELECT *
FROM (SELECT game_id, season, week, home_team, away_team, y_home, rest_diff FROM games_core)
JOIN (SELECT game_id, precip, snow, altitude_flag FROM game_environment) USING (game_id)
JOIN (SELECT game_id, COLUMNS(* EXCLUDE (game_id, side)) AS "home_\0" FROM sides WHERE side = 'home') USING (game_id)
JOIN (SELECT game_id, COLUMNS(* EXCLUDE (game_id, side)) AS "away_\0" FROM sides WHERE side = 'away') USING (game_id)
JOIN matchup_features USING (game_id)
JOIN upset_propensity USING (game_id)
