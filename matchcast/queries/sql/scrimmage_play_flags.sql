-- uses: flagged_plays
SELECT game_id, play_id, is_pass, is_d3, exp_pass, exp_run, is_close, is_lead, is_trail, has_motion, is_shotgun,
       is_under_center, pressure_events, play_sec
FROM flagged_plays
