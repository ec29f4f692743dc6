-- uses: team_week_counts
SELECT season, week, team, side,
       pass_epa_sum / nullif(n_pass, 0) AS pass_epa_pp,
       run_epa_sum / nullif(n_run, 0) AS rush_epa_pp,
       succ_all / n_off_plays AS off_sr,
       pass_succ / nullif(n_pass, 0) AS pass_sr,
       run_succ / nullif(n_run, 0) AS rush_sr,
       d3p_succ / nullif(d3p_att, 0) AS sr_3d_pass,
       d3r_succ / nullif(d3r_att, 0) AS sr_3d_run,
       close_succ / nullif(close_cnt, 0) AS sr_close,
       lead_succ / nullif(lead_cnt, 0) AS sr_leadbig,
       trail_succ / nullif(trail_cnt, 0) AS trailing_sr,
       fum / n_off_plays AS fum_rate,
       fum_lost / n_off_plays AS fum_lost_rate,
       ints / nullif(n_pass, 0) AS int_rate,
       (sacks + qb_hits + pressures) / nullif(n_pass + sacks, 0) AS pressure_rate,
       motion_cnt / n_off_plays AS motion_rate,
       shotgun_cnt / n_off_plays AS shotgun_rate,
       under_center_cnt / n_off_plays AS under_center_rate,
       play_sec / n_off_plays AS seconds_per_play,
       60 * n_off_plays / nullif(play_sec, 0) AS tempo_pace,
       play_sec / nullif(drive_count, 0) AS time_pos_eff,
       exp_pass_cnt / nullif(n_pass, 0) AS exp_pass_rate,
       exp_run_cnt / nullif(n_run, 0) AS exp_run_rate,
       (exp_pass_cnt + exp_run_cnt) / n_off_plays AS exp_rate
FROM team_week_counts
