-- uses: corrected_plays, canonical_teams
SELECT *,
       coalesce(avg(epa_per_play) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING), 0) AS l4_mean,
       coalesce(avg(epa_per_play) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING), 0) AS l8_mean
FROM (
    SELECT season, week, canonical AS team, count(*) AS n_plays, coalesce(avg(epa), 0) AS epa_per_play
    FROM corrected_plays JOIN canonical_teams ON raw = posteam
    WHERE season_type = 'REG'
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY team ORDER BY season, week)
