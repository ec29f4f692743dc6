-- uses: latest_injury_status
SELECT season, week, team, count(*) AS n_listed,
       count(*) FILTER (upper(status) IN ('OUT', 'DOUBTFUL')) AS n_out,
       count(*) FILTER (upper(status) IN ('OUT', 'DOUBTFUL') AND upper(position) = 'QB') AS n_qb_out
FROM latest_injury_status
GROUP BY ALL
