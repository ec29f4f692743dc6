-- uses: plays_by_side
SELECT season, week, team, side,
       stddev_samp(epa) AS epa_sd,
       stddev_samp(epa) FILTER (is_pass = 1) AS pass_epa_sd,
       stddev_samp(epa) FILTER (is_pass = 0) AS rush_epa_sd
FROM plays_by_side
GROUP BY season, week, team, side
