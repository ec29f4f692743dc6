-- uses: weekly_epa
WITH series AS (
    SELECT season, week, team,
           unnest(['pass_epa_pp', 'rush_epa_pp', 'def_pass_epa_pp', 'def_rush_epa_pp']) AS metric,
           unnest([pass_epa_pp, rush_epa_pp, def_pass_epa_pp, def_rush_epa_pp]) AS x
    FROM weekly_epa
),
rolled AS (
    SELECT season, week, team, metric,
           lag(x) OVER w AS lagged,
           IF(count(x) OVER w4 >= 2, avg(x) OVER w4, NULL) AS short_mean,
           IF(count(x) OVER w8 >= 3, avg(x) OVER w8, NULL) AS long_mean,
           list_filter(list(x) OVER w8, lambda v: v IS NOT NULL)[-5:] AS latest
    FROM series
    WINDOW w AS (PARTITION BY team, metric ORDER BY season, week),
           w4 AS (PARTITION BY team, metric ORDER BY season, week ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
           w8 AS (PARTITION BY team, metric ORDER BY season, week ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
),
slopes AS (
    SELECT season, week, team, metric, regr_slope(v, i) AS slope
    FROM (SELECT *, unnest(latest) AS v, unnest(range(len(latest))) AS i FROM rolled WHERE len(latest) >= 3)
    GROUP BY ALL
)
SELECT season, week, team, metric, lagged,
       coalesce(short_mean, IF(week <= 3, avg(lagged) OVER s, NULL)) AS l4,
       coalesce(long_mean, IF(week <= 3, avg(lagged) OVER s, NULL)) AS l8,
       coalesce(short_mean - long_mean, IF(week <= 3, 0, NULL)) AS trend,
       coalesce(slope, IF(week <= 3, 0, NULL)) AS slope5
FROM rolled LEFT JOIN slopes USING (season, week, team, metric)
WINDOW s AS (PARTITION BY season, metric)
