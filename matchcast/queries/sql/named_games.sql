-- Games with the name keys under which the odds service lists their teams.
-- uses: canonical_games
SELECT g.*,
       trim(regexp_replace(regexp_replace(lower(coalesce(h.team_name, home_team)), '[^a-z0-9 ]', '', 'g'),
                           ' +', ' ', 'g')) AS home_key,
       trim(regexp_replace(regexp_replace(lower(coalesce(a.team_name, away_team)), '[^a-z0-9 ]', '', 'g'),
                           ' +', ' ', 'g')) AS away_key
FROM canonical_games g
LEFT JOIN teams h ON h.team_abbr = home_team
LEFT JOIN teams a ON a.team_abbr = away_team
