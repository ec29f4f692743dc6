-- uses: passer_week_stats
SELECT season, week, team, qb_id, qb_name, db AS qb_db_week,
       IF(count(epa_per_db) OVER w4 >= 2, avg(epa_per_db) OVER w4, NULL) AS epa_per_db_l4,
       IF(count(epa_per_db) OVER w8 >= 3, avg(epa_per_db) OVER w8, NULL) AS epa_per_db_l8,
       epa_per_db_l4 - epa_per_db_l8 AS epa_per_db_trend,
       IF(count(sack_rate) OVER w4 >= 2, avg(sack_rate) OVER w4, NULL) AS sack_rate_l4,
       IF(count(sack_rate) OVER w8 >= 3, avg(sack_rate) OVER w8, NULL) AS sack_rate_l8,
       sack_rate_l4 - sack_rate_l8 AS sack_rate_trend,
       IF(count(int_rate) OVER w4 >= 2, avg(int_rate) OVER w4, NULL) AS int_rate_l4,
       IF(count(int_rate) OVER w8 >= 3, avg(int_rate) OVER w8, NULL) AS int_rate_l8,
       int_rate_l4 - int_rate_l8 AS int_rate_trend,
       IF(count(ypa) OVER w4 >= 2, avg(ypa) OVER w4, NULL) AS ypa_l4,
       IF(count(ypa) OVER w8 >= 3, avg(ypa) OVER w8, NULL) AS ypa_l8,
       ypa_l4 - ypa_l8 AS ypa_trend,
       IF(count(fd_rate) OVER w4 >= 2, avg(fd_rate) OVER w4, NULL) AS fd_rate_l4,
       IF(count(fd_rate) OVER w8 >= 3, avg(fd_rate) OVER w8, NULL) AS fd_rate_l8,
       fd_rate_l4 - fd_rate_l8 AS fd_rate_trend
FROM passer_week_stats
WINDOW w4 AS (PARTITION BY qb_id ORDER BY season, week, team ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
       w8 AS (PARTITION BY qb_id ORDER BY season, week, team ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
QUALIFY row_number() OVER (PARTITION BY season, week, team ORDER BY db DESC, qb_id) = 1
