-- uses: team_week_rates
SELECT *,
       tempo_pace - avg(tempo_pace) OVER w AS tempo_vs_avg,
       def_tempo_pace_allowed - avg(def_tempo_pace_allowed) OVER w AS def_tempo_vs_avg_allowed
FROM (
    SELECT season, week, team,
           max(r.tempo_pace) FILTER (side = 'off') AS tempo_pace,
           max(r.tempo_pace) FILTER (side = 'def') AS def_tempo_pace_allowed
    FROM team_week_rates r GROUP BY ALL
)
WINDOW w AS (PARTITION BY season, week)
