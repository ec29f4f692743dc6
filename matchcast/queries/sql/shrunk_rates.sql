-- uses: team_week_counts, team_week_rates, special_teams_and_kicking
SELECT season, week, team,
       (d3p_succ + 100 * sr3p) / (nullif(d3p_att, 0) + 100) AS sr_3d_pass_shr,
       (d3r_succ + 100 * sr3r) / (nullif(d3r_att, 0) + 100) AS sr_3d_run_shr,
       (ints + 300 * intr) / (nullif(n_pass, 0) + 300) AS int_rate_shr,
       (fum + 200 * fumr) / (n_off_plays + 200) AS fum_rate_shr,
       (sacks + qb_hits + pressures + 150 * press) / (nullif(n_pass + sacks, 0) + 150) AS pressure_rate_allowed_shr,
       (k_fg4055_made + 10 * kfg) / (nullif(k_fg4055_att, 0) + 10) AS k_fg4055_rate_shr,
       sr3p, sr3r, intr, fumr, press, kfg,
       fum_lost_rate - fum_rate / 2 AS fum_luck
FROM (
    SELECT *, avg(sr_3d_pass) OVER s AS sr3p, avg(sr_3d_run) OVER s AS sr3r, avg(int_rate) OVER s AS intr,
           avg(fum_rate) OVER s AS fumr, avg(pressure_rate) OVER s AS press, avg(k_fg4055_rate) OVER s AS kfg
    FROM team_week_counts
    JOIN team_week_rates USING (season, week, team, side)
    LEFT JOIN special_teams_and_kicking USING (season, week, team)
    WHERE side = 'off'
    WINDOW s AS (PARTITION BY season)
)
