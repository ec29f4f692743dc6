-- uses: weekly_measures, win_rates
WITH same_week AS (
    SELECT season, week, team,
           COLUMNS('^(?:def_)?(?:n_.*|.*_(?:att|cnt|succ|sum|count|made)|succ_all|play_sec|st_n)$'),
           COLUMNS('^(?:def_)?(?:fum|fum_lost|ints|sacks|qb_hits|pressures)$'),
           def_sr_close, def_sr_leadbig, def_fum_rate, def_fum_lost_rate, def_int_rate, st_epa_mean, st_epa_sd,
           sr3p, sr3r, intr, fumr, press, kfg
    FROM weekly_measures
),
lagged AS (
    SELECT season, week, team,
           lag(COLUMNS([
               'pass_epa_pp', 'rush_epa_pp', 'off_sr', 'pass_sr', 'rush_sr', 'sr_3d_pass', 'sr_3d_run', 'sr_close',
               'sr_leadbig', 'trailing_sr', 'fum_rate', 'fum_lost_rate', 'int_rate', 'pressure_rate_allowed',
               'motion_rate', 'shotgun_rate', 'under_center_rate', 'seconds_per_play', 'tempo_pace', 'time_pos_eff',
               'exp_pass_rate', 'exp_run_rate', 'exp_rate', 'epa_sd', 'pass_epa_sd', 'rush_epa_sd', 'k_fg4055_rate',
               'fum_luck', 'tempo_vs_avg'
           ])) OVER w AS "\0",
           lag(COLUMNS('^.*_shr$')) OVER w AS "\0",
           lag(COLUMNS('^def_(?:.*_(?:pp|sr|sd|mean|allowed)|sr_3d_.*|exp.*_rate|pressure_rate)$')) OVER w AS "\0"
    FROM weekly_measures
    WINDOW w AS (PARTITION BY team ORDER BY season, week)
),
spans AS (
    SELECT season, week, team, metric,
           IF(count(x) OVER (w ROWS 3 PRECEDING) >= 2, avg(x) OVER (w ROWS 3 PRECEDING), NULL) AS short_mean,
           IF(count(x) OVER (w ROWS 7 PRECEDING) >= 3, avg(x) OVER (w ROWS 7 PRECEDING), NULL) AS long_mean,
           IF(count(x) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) >= 3,
              avg(x) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING), NULL) AS delayed_mean,
           list_filter(list(x) OVER (w ROWS 7 PRECEDING), lambda v: v IS NOT NULL)[-5:] AS latest,
           IF(week <= 3, avg(x) OVER (PARTITION BY season, metric), NULL) AS usual
    FROM lagged UNPIVOT INCLUDE NULLS (x FOR metric IN (COLUMNS(* EXCLUDE (season, week, team))))
    WINDOW w AS (PARTITION BY team, metric ORDER BY season, week)
),
form AS (
    SELECT season, week, team, map(list(metric), list({
        'l4': coalesce(short_mean, usual),
        'l8': coalesce(IF(metric = 'fum_luck', delayed_mean, long_mean), usual),
        'trend': coalesce(short_mean - long_mean, IF(week <= 3, 0, NULL)),
        -- The least-squares weights for three, four and five values.
        'slope5': coalesce(list_dot_product(latest, [
            NULL, NULL, [-0.5, 0, 0.5], [-0.3, -0.1, 0.1, 0.3], [-0.2, -0.1, 0, 0.1, 0.2]
        ][len(latest)]::DOUBLE[]), IF(week <= 3, 0, NULL))
    })) AS by_metric
    FROM spans
    GROUP BY ALL
)
SELECT * EXCLUDE (by_metric),
       by_metric[alias(COLUMNS(lagged.* EXCLUDE (season, week, team)))].l4 AS "\0_l4",
       by_metric[alias(COLUMNS(lagged.* EXCLUDE (season, week, team)))].l8 AS "\0_l8",
       by_metric[alias(COLUMNS(lagged.* EXCLUDE (season, week, team)))].trend AS "\0_trend",
       by_metric[alias(COLUMNS(lagged.* EXCLUDE (season, week, team)))].slope5 AS "\0_slope5"
FROM same_week
JOIN lagged USING (season, week, team)
JOIN form USING (season, week, team)
LEFT JOIN win_rates USING (season, week, team)
