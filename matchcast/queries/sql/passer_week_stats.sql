-- uses: canonical_plays
SELECT season, week, posteam AS team, passer_player_id AS qb_id,
       min(passer_player_name) AS qb_name,
       count(*) FILTER (play_type = 'pass') AS attempts,
       coalesce(sum(sack), 0)::BIGINT AS sacks,
       attempts + sacks AS db,
       coalesce(sum(epa), 0) / nullif(db, 0) AS epa_per_db,
       sacks / nullif(db, 0) AS sack_rate,
       coalesce(sum(interception), 0) / nullif(attempts, 0) AS int_rate,
       coalesce(sum(yards_gained), 0) / nullif(attempts, 0) AS ypa,
       coalesce(sum(first_down), 0) / nullif(attempts, 0) AS fd_rate
FROM canonical_plays
WHERE IF((SELECT count(qb_dropback) FROM plays) > 0, qb_dropback > 0, play_type = 'pass' OR sack = 1)
  AND posteam IS NOT NULL AND passer_player_id IS NOT NULL
GROUP BY season, week, posteam, passer_player_id
