-- uses: team_week_counts, team_week_rates
SELECT season, week, team, n_pass, n_run, pass_epa_pp, rush_epa_pp, off_sr, ints + fum_lost AS turnovers
FROM team_week_counts JOIN team_week_rates USING (season, week, team, side)
WHERE side = 'off'
