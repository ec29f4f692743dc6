-- One row per modelled game and model feature, with the feature's value or null.
-- uses: games_core, game_sides, venue_one_hot, matchup_features, upset_propensity
-- uses: team_week_features, injury_counts, rest_travel, qb_form, qb_flags
WITH context AS (
    FROM (SELECT game_id, rest_diff, is_div, is_prime, g.temp, wind FROM games_core g)
    JOIN matchup_features USING (game_id)
    JOIN upset_propensity USING (game_id)
),
starters AS (
    SELECT * EXCLUDE (qb_id, qb_name)
           RENAME (int_rate_l4 AS qb_int_rate_l4, int_rate_l8 AS qb_int_rate_l8, int_rate_trend AS qb_int_rate_trend)
    FROM qb_form
),
sides AS (
    SELECT * EXCLUDE (season, week, team)
    FROM (SELECT game_id, side, season, week, team FROM game_sides)
    LEFT JOIN team_week_features USING (season, week, team)
    LEFT JOIN injury_counts USING (season, week, team)
    LEFT JOIN rest_travel USING (season, week, team)
    LEFT JOIN starters USING (season, week, team)
    LEFT JOIN (SELECT * EXCLUDE (qb_id, qb_prev) FROM qb_flags) USING (season, week, team)
),
cells AS (
    SELECT game_id, 'game' AS block, name AS feature, x
    FROM (SELECT game_id, COLUMNS(* EXCLUDE game_id)::DOUBLE FROM context)
    UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE game_id)))
    UNION ALL
    SELECT game_id, 'game', feature, flag FROM venue_one_hot
    UNION ALL
    SELECT game_id, side, side || '_' || name, x
    FROM (SELECT game_id, side, COLUMNS(* EXCLUDE (game_id, side))::DOUBLE FROM sides)
    UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (game_id, side))))
)
SELECT season, week, cells.* FROM cells JOIN games_core USING (game_id)
