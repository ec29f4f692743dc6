-- uses: canonical_games
SELECT game_id, game_date,
       coalesce(try_cast(regexp_extract(gametime, '^[ \t\r\n]*([0-9]{1,2})[ \t\r\n]*(:|$)', 1) AS INT), -1)
           AS kickoff_hour,
       (kickoff_hour IN (20, 21))::INT AS is_prime,
       coalesce(regexp_matches(lower(game_weather), 'rain|shower|drizzle|storm|precip'), false)::INT AS precip,
       coalesce(regexp_matches(lower(game_weather), 'snow|sleet|flurr|blizzard|hail'), false)::INT AS snow,
       coalesce(high_altitude = 1, false)::INT AS altitude_flag
FROM canonical_games LEFT JOIN teams ON team_abbr = home_team
