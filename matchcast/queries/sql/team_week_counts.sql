-- uses: plays_by_side
SELECT season, week, team, side,
       count(*) AS n_off_plays,
       count(*) FILTER (is_pass = 1) AS n_pass,
       count(*) FILTER (is_pass = 0) AS n_run,
       count(*) FILTER (down = 3 AND is_pass = 1) AS d3p_att,
       count(*) FILTER (down = 3 AND is_pass = 0) AS d3r_att,
       sum(is_close)::BIGINT AS close_cnt,
       sum(is_lead)::BIGINT AS lead_cnt,
       sum(is_trail)::BIGINT AS trail_cnt,
       coalesce(sum(fumble), 0)::BIGINT AS fum,
       coalesce(sum(fumble_lost), 0)::BIGINT AS fum_lost,
       coalesce(sum(interception), 0)::BIGINT AS ints,
       sum(exp_pass)::BIGINT AS exp_pass_cnt,
       sum(exp_run)::BIGINT AS exp_run_cnt,
       coalesce(sum(sack), 0)::BIGINT AS sacks,
       coalesce(sum(qb_hit), 0)::BIGINT AS qb_hits,
       coalesce(sum(pressure), 0)::BIGINT AS pressures,
       sum(has_motion)::BIGINT AS motion_cnt,
       sum(is_shotgun)::BIGINT AS shotgun_cnt,
       sum(is_under_center)::BIGINT AS under_center_cnt,
       count(DISTINCT (game_id, drive)) FILTER (drive IS NOT NULL) AS drive_count,
       coalesce(sum(epa) FILTER (is_pass = 1), 0) AS pass_epa_sum,
       coalesce(sum(epa) FILTER (is_pass = 0), 0) AS run_epa_sum,
       coalesce(sum(success), 0) AS succ_all,
       coalesce(sum(success) FILTER (is_pass = 1), 0) AS pass_succ,
       coalesce(sum(success) FILTER (is_pass = 0), 0) AS run_succ,
       coalesce(sum(success) FILTER (down = 3 AND is_pass = 1), 0) AS d3p_succ,
       coalesce(sum(success) FILTER (down = 3 AND is_pass = 0), 0) AS d3r_succ,
       coalesce(sum(success) FILTER (is_close = 1), 0) AS close_succ,
       coalesce(sum(success) FILTER (is_lead = 1), 0) AS lead_succ,
       coalesce(sum(success) FILTER (is_trail = 1), 0) AS trail_succ,
       sum(play_sec) AS play_sec
FROM plays_by_side
GROUP BY season, week, team, side
