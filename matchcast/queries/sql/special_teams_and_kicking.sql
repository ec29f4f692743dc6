-- uses: canonical_plays
WITH special AS (SELECT * FROM canonical_plays WHERE play_type IN ('punt', 'kickoff', 'field_goal', 'extra_point')),
own AS (
    SELECT season, week, posteam AS team, count(*) AS st_n, avg(epa) AS st_epa_mean, stddev_samp(epa) AS st_epa_sd
    FROM special WHERE posteam IS NOT NULL GROUP BY ALL
),
against AS (
    SELECT season, week, defteam AS team,
           count(*) AS def_st_n, avg(epa) AS def_st_epa_mean, stddev_samp(epa) AS def_st_epa_sd
    FROM special WHERE defteam IS NOT NULL GROUP BY ALL
),
kicking AS (
    SELECT season, week, posteam AS team,
           count(*) FILTER (kick_distance BETWEEN 40 AND 55) AS k_fg4055_att,
           count(*) FILTER (kick_distance BETWEEN 40 AND 55 AND lower(field_goal_result) = 'made') AS k_fg4055_made
    FROM special WHERE play_type = 'field_goal' GROUP BY ALL
)
SELECT *, k_fg4055_made / nullif(k_fg4055_att, 0) AS k_fg4055_rate
FROM (SELECT * FROM own FULL JOIN against USING (season, week, team))
LEFT JOIN kicking USING (season, week, team)
