-- Each odds snapshot once, with its kickoff and both teams' name keys.
SELECT *,
       CASE WHEN regexp_full_match(commence_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\dZ')
            THEN try_cast(commence_time AS TIMESTAMPTZ) END AS commence_at,
       trim(regexp_replace(regexp_replace(lower(coalesce(home_team, '')), '[^a-z0-9 ]', '', 'g'),
                           ' +', ' ', 'g')) AS home_key,
       trim(regexp_replace(regexp_replace(lower(coalesce(away_team, '')), '[^a-z0-9 ]', '', 'g'),
                           ' +', ' ', 'g')) AS away_key
FROM odds_events
QUALIFY row_number() OVER (PARTITION BY snapshot_id) = 1
