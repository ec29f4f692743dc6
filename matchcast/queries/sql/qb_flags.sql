-- uses: qb_form, team_reports
SELECT season, week, team, qb_id,
       lag(qb_id) OVER (PARTITION BY team ORDER BY season, week) AS qb_prev,
       IF(qb_id = qb_prev, 0, 1) AS qb_changed,
       coalesce(n_out, 0) AS qb_out_count,
       (qb_out_count > 0)::INT AS qb_is_out
FROM qb_form
LEFT JOIN (
    SELECT season, week, team, count(*) AS n_out
    FROM team_reports WHERE is_absent AND upper(position) = 'QB' GROUP BY ALL
) USING (season, week, team)
