-- uses: team_reports
SELECT season, week, team, gsis_id, status, position, date_modified,
       count(*) OVER (PARTITION BY season, week, team, gsis_id) AS n_reports
FROM team_reports
WHERE gsis_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY season, week, team, gsis_id
    ORDER BY date_modified DESC NULLS LAST, status DESC NULLS LAST, position DESC NULLS LAST
) = 1
