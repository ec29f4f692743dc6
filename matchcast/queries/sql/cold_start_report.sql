-- uses: feature_values, backfill_ids
SELECT season, week, count(*) AS n_games,
       count(*) FILTER (qbs < 2) AS n_unknown_qb,
       count(*) FILTER (coaches < 2) AS n_unknown_coach,
       median(missing_share) AS median_missing_share
FROM (SELECT season, week, game_id, avg((x IS NULL)::INT) AS missing_share FROM feature_values GROUP BY ALL)
JOIN (SELECT game_id, count(qb_id) AS qbs, count(coach) AS coaches FROM backfill_ids GROUP BY ALL) USING (game_id)
GROUP BY season, week
