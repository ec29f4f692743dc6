-- Each team-week's EPA per pass and per run, for and against.
-- uses: team_week_rates
SELECT season, week, team,
       max(r.pass_epa_pp) FILTER (side = 'off') AS pass_epa_pp,
       max(r.rush_epa_pp) FILTER (side = 'off') AS rush_epa_pp,
       max(r.pass_epa_pp) FILTER (side = 'def') AS def_pass_epa_pp,
       max(r.rush_epa_pp) FILTER (side = 'def') AS def_rush_epa_pp
FROM team_week_rates r
GROUP BY ALL
