-- uses: modelled_games, team_week_features
SELECT game_id,
       h.pass_epa_pp_l8 - a.def_pass_epa_pp_l8 AS pass_mismatch,
       h.rush_epa_pp_l8 - a.def_rush_epa_pp_l8 AS rush_mismatch,
       h.pass_epa_pp_trend - a.def_pass_epa_pp_trend AS momentum_mismatch_pass,
       h.rush_epa_pp_trend - a.def_rush_epa_pp_trend AS momentum_mismatch_rush,
       h.exp_pass_rate_l8 - a.def_exp_pass_rate_l8 AS explosive_pass_mismatch,
       h.exp_run_rate_l8 - a.def_exp_run_rate_l8 AS explosive_run_mismatch,
       h.sr_3d_pass_shr_l8 - a.def_sr_3d_pass_l8 AS third_down_pass_mismatch,
       h.sr_3d_run_shr_l8 - a.def_sr_3d_run_l8 AS third_down_run_mismatch,
       a.def_pressure_rate_l8 - h.pressure_rate_allowed_l8 AS pressure_mismatch,
       h.def_pressure_rate_l8 - a.pressure_rate_allowed_l8 AS def_pressure_edge,
       h.motion_rate_l8 - a.def_motion_rate_allowed_l8 AS motion_mismatch,
       h.def_tempo_vs_avg_allowed_l8 - a.tempo_vs_avg_l8 AS def_tempo_edge,
       h.st_epa_mean - a.def_st_epa_mean_l8 AS st_mismatch,
       h.tempo_vs_avg_l8 - a.tempo_vs_avg_l8 AS tempo_mismatch,
       h.time_pos_eff_l8 - a.time_pos_eff_l8 AS time_pos_eff_mismatch,
       h.trailing_sr_l8 - a.trailing_sr_l8 AS comeback_mismatch,
       h.k_fg4055_rate_shr_l8 - a.k_fg4055_rate_shr_l8 AS kicker_edge_4055
FROM modelled_games g
LEFT JOIN team_week_features h ON (h.season, h.week, h.team) = (g.season, g.week, home_team)
LEFT JOIN team_week_features a ON (a.season, a.week, a.team) = (g.season, g.week, away_team)
