-- Every raw team code in the feeds with its canonical code.
SELECT raw, coalesce(team_abbr, cleaned) AS canonical
FROM (
    SELECT raw, upper(trim(raw, E' \t\r\n')) AS cleaned
    FROM (
        SELECT unnest([home_team, away_team]) AS raw FROM schedules
        UNION SELECT unnest([posteam, defteam]) FROM plays
        UNION SELECT posteam FROM play_updates
        UNION SELECT team FROM injuries
    )
)
LEFT JOIN team_aliases ON alias_abbr = cleaned
