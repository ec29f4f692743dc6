-- uses: corrected_plays
SELECT game_id, count(*) AS n_plays,
       count(update_id) FILTER (first_load) AS n_replaced,
       count(*) FILTER (NOT first_load) AS n_inserted,
       count(*) FILTER (play_type = 'pass') AS n_passes,
       coalesce(sum(epa), 0) AS epa_sum,
       coalesce(sum(yards_gained), 0) AS yards_sum
FROM corrected_plays
GROUP BY game_id
