-- uses: canonical_plays
WITH sides AS (
    SELECT season, week, team, side,
           count(*) AS plays,
           avg(epa) AS epa_per_play,
           avg(success) AS success_rate,
           avg(pass) AS pass_rate,
           avg(coalesce(pass, 0)) FILTER (down IN (1, 2)) AS ed_pass_rate,
           avg(coalesce(pass_touchdown = 1 OR rush_touchdown = 1, false)::INT) FILTER (yardline_100 <= 20)
               AS rz_td_rate,
           avg(coalesce(penalty, 0)) AS penalty_rate,
           avg(coalesce(penalty_yards, 0)) AS penalty_yds_per_play
    FROM (SELECT *, unnest(['off', 'def']) AS side, unnest([posteam, defteam]) AS team FROM canonical_plays)
    WHERE season_type = 'REG' AND team IS NOT NULL
    GROUP BY ALL
),
packed AS (SELECT {'season': season, 'week': week, 'team': team} AS k, * EXCLUDE (season, week, team) FROM sides),
weeks AS (
    FROM (SELECT k, COLUMNS(* EXCLUDE (k, side)) AS "off_\0" FROM packed WHERE side = 'off')
    FULL JOIN (SELECT k, COLUMNS(* EXCLUDE (k, side)) AS "def_\0" FROM packed WHERE side = 'def') USING (k)
)
SELECT k.season, k.week, k.team,
       coalesce(avg(coalesce(COLUMNS(* EXCLUDE k), 0)) OVER w4, 0) AS "\0_l4_mean",
       coalesce(avg(coalesce(COLUMNS(* EXCLUDE k), 0)) OVER w8, 0) AS "\0_l8_mean",
       coalesce(avg(coalesce(COLUMNS(* EXCLUDE k), 0)) OVER w4 - avg(coalesce(COLUMNS(* EXCLUDE k), 0)) OVER w8, 0)
           AS "\0_delta_l4_l8"
FROM weeks
WINDOW w4 AS (PARTITION BY k.team ORDER BY k.season, k.week ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
       w8 AS (PARTITION BY k.team ORDER BY k.season, k.week ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
