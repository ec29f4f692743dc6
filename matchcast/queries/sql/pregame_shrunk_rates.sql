-- uses: team_week_counts
WITH trials AS (
    SELECT season, week, team, unnest(['sr_3d_pass', 'int_rate']) AS metric,
           unnest([d3p_att, n_pass]) AS n, unnest([d3p_succ, ints]) AS x, unnest([100, 300]) AS k
    FROM team_week_counts WHERE side = 'off'
),
with_prior AS (
    SELECT *, coalesce(
        (SELECT avg(x / n) FROM trials e
         WHERE n > 0 AND e.metric = t.metric AND e.season = t.season AND e.week < t.week),
        (SELECT avg(x / n) FROM trials e
         WHERE n > 0 AND e.metric = t.metric AND e.season = t.season - 1)
    ) AS prior
    FROM trials t
)
SELECT season, week, team, metric, n, x, prior, (x + k * prior) / (nullif(n, 0) + k) AS shrunk FROM with_prior
