-- uses: modelled_games
WITH venues AS (SELECT game_id, ['roof_' || roof, 'surface_' || surface] AS present FROM modelled_games),
flags AS (
    SELECT game_id, present,
           unnest((SELECT list(DISTINCT name) FROM (SELECT unnest(present) AS name FROM venues))) AS feature
    FROM venues
)
SELECT game_id, feature, (dense_rank() OVER (ORDER BY feature) - 1)::INT AS feature_no,
       list_contains(present, feature)::INT AS flag
FROM flags
