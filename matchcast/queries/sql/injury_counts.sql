-- uses: team_reports
SELECT season, week, team,
       count(*) FILTER (is_absent AND spot = 'QB') AS out_doubtful_qb,
       count(*) FILTER (is_absent AND spot IN ('OL', 'C', 'G', 'T', 'OG', 'OT', 'OC')) AS out_doubtful_ol,
       count(*) FILTER (is_absent AND spot IN ('WR', 'TE')) AS out_doubtful_wr_te,
       count(*) FILTER (is_absent AND spot IN ('RB', 'FB')) AS out_doubtful_rb,
       count(*) FILTER (is_absent AND spot IN ('DL', 'DE', 'DT', 'NT', 'EDGE')) AS out_doubtful_dl,
       count(*) FILTER (is_absent AND spot IN ('LB', 'ILB', 'OLB')) AS out_doubtful_lb,
       count(*) FILTER (is_absent AND spot IN ('DB', 'CB', 'S', 'SS', 'FS')) AS out_doubtful_db,
       count(*) FILTER (is_absent AND spot IN ('K', 'P', 'LS', 'ST')) AS out_doubtful_k_st,
       count(*) FILTER (is_absent) - out_doubtful_qb - out_doubtful_ol - out_doubtful_wr_te - out_doubtful_rb
           - out_doubtful_dl - out_doubtful_lb - out_doubtful_db - out_doubtful_k_st AS out_doubtful_other,
       count(*) FILTER (is_absent) AS out_doubtful_total
FROM (SELECT *, upper(trim(position, E' \t\r\n')) AS spot FROM team_reports)
GROUP BY season, week, team
