-- uses: game_sides, weekly_epa
WITH recent AS (
    SELECT s.game_id, s.side, COLUMNS(e.* EXCLUDE (season, week, team))
    FROM game_sides s
    LEFT JOIN weekly_epa e ON e.team = s.team AND (e.season, e.week) < (s.season, s.week)
    QUALIFY row_number() OVER (PARTITION BY s.game_id, s.side ORDER BY e.season DESC, e.week DESC) <= 8
),
form AS (
    SELECT game_id, side, IF(count(COLUMNS('.*_pp')) >= 3, avg(COLUMNS('.*_pp')), NULL) AS "\0_l8"
    FROM recent GROUP BY game_id, side
)
SELECT *,
       home_pass_epa_pp_l8 - away_def_pass_epa_pp_l8 AS pass_mismatch,
       home_rush_epa_pp_l8 - away_def_rush_epa_pp_l8 AS rush_mismatch
FROM (SELECT game_id, COLUMNS('.*_l8') AS "home_\0" FROM form WHERE side = 'home')
JOIN (SELECT game_id, COLUMNS('.*_l8') AS "away_\0" FROM form WHERE side = 'away') USING (game_id)
