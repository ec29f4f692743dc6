-- uses: game_sides
WITH units(rule, is_bad) AS (
    SELECT 'game_id_unique', count(*) > 1 FROM schedules GROUP BY game_id
    UNION ALL SELECT 'play_key_unique', count(*) > 1 FROM plays GROUP BY game_id, play_id
    UNION ALL SELECT 'one_game_per_week', count(*) > 1 FROM game_sides GROUP BY season, week, team
    UNION ALL SELECT 'scores_paired', (home_score IS NULL) <> (away_score IS NULL) FROM schedules
    UNION ALL SELECT 'team_listed', team NOT IN (SELECT team_abbr FROM teams) FROM game_sides GROUP BY team
    UNION ALL SELECT 'plays_have_game', game_id NOT IN (SELECT game_id FROM schedules) FROM plays GROUP BY game_id
    UNION ALL SELECT 'scored_game_has_plays', game_id NOT IN (SELECT game_id FROM plays)
              FROM schedules WHERE home_score + away_score IS NOT NULL
    UNION ALL SELECT 'forecast_finite', NOT coalesce(isfinite(home_logit + home_points + away_points), false)
              FROM outside_forecasts
)
SELECT rule, count(is_bad) AS n_checked, count(*) FILTER (is_bad) AS n_failed, n_failed = 0 AS passed
FROM unnest(['game_id_unique', 'play_key_unique', 'one_game_per_week', 'scores_paired', 'team_listed',
             'plays_have_game', 'scored_game_has_plays', 'forecast_finite']) t(rule)
LEFT JOIN units USING (rule)
GROUP BY rule
