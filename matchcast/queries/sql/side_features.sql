-- The main team-week columns of each side of a game.
-- uses: game_sides, team_week_features, injury_counts, rest_travel, qb_form, qb_flags
SELECT game_id, side, pass_epa_pp_l8, def_pass_epa_pp_l8, t.int_rate_l8, win_pct_l8, out_doubtful_total, rest_days,
       tz_travel, q.qb_id AS starter_id, epa_per_db_l8, q.int_rate_l8 AS qb_int_rate_l8, qb_changed, qb_is_out,
       k_fg4055_rate_l8
FROM game_sides
LEFT JOIN team_week_features t USING (season, week, team)
LEFT JOIN injury_counts USING (season, week, team)
LEFT JOIN rest_travel USING (season, week, team)
LEFT JOIN qb_form q USING (season, week, team)
LEFT JOIN qb_flags USING (season, week, team)
