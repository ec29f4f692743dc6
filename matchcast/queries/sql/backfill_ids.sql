-- uses: game_sides, id_vocabularies
WITH sides AS (SELECT * FROM game_sides WHERE game_type = 'REG' AND margin IS DISTINCT FROM 0),
looked_back AS (
    SELECT *, lag(qb_id IGNORE NULLS) OVER w AS last_qb, lag(coach IGNORE NULLS) OVER w AS last_coach
    FROM sides WINDOW w AS (PARTITION BY team ORDER BY season, week, game_id, side DESC)
),
filled AS (
    SELECT game_id, side, team, qb_id AS own_qb, coach AS own_coach,
           coalesce(qb_id, first_value(last_qb) OVER w) AS qb_id,
           coalesce(coach, first_value(last_coach) OVER w) AS coach
    FROM looked_back WINDOW w AS (PARTITION BY team, season, week ORDER BY game_id, side DESC)
)
SELECT game_id, side, team, qb_id, coach,
       (qb_id IS DISTINCT FROM own_qb)::INT AS qb_filled,
       (coach IS DISTINCT FROM own_coach)::INT AS coach_filled,
       greatest((SELECT idx FROM id_vocabularies WHERE domain = 'qb' AND token = qb_id), 1) AS qb_idx,
       greatest((SELECT idx FROM id_vocabularies WHERE domain = 'coach' AND token = coach), 1) AS coach_idx
FROM filled
