-- uses: game_sides
SELECT season, week, team,
       (game_date - lag(game_date) OVER by_date)::INT AS rest_days,
       coalesce(rest_days <= 4, false)::INT AS short_week,
       coalesce(rest_days >= 13, false)::INT AS bye_prev,
       coalesce(h.tz_offset, 0) - coalesce(t.tz_offset, 0) AS tz_travel,
       (tz_travel > 0)::INT AS east_travel,
       (tz_travel < 0)::INT AS west_travel,
       (side = 'away')::INT AS is_road
FROM game_sides
LEFT JOIN teams h ON h.team_abbr = host
LEFT JOIN teams t ON t.team_abbr = team
WHERE game_type = 'REG'
WINDOW by_date AS (PARTITION BY team ORDER BY season, game_date NULLS LAST, game_id, side DESC)
QUALIFY row_number() OVER (PARTITION BY team, season, week ORDER BY game_date DESC NULLS FIRST, game_id DESC, side) = 1
