-- uses: identity_tokens, modelled_games
WITH saved AS (
    SELECT domain, token, (row_number() OVER (PARTITION BY domain ORDER BY token) + 1)::INT AS idx
    FROM identity_tokens WHERE first_season < 2025
)
SELECT game_id,
       coalesce((SELECT idx FROM saved WHERE domain = 'team' AND token = home_team), 1) AS home_team_id,
       coalesce((SELECT idx FROM saved WHERE domain = 'team' AND token = away_team), 1) AS away_team_id,
       coalesce((SELECT idx FROM saved WHERE domain = 'qb' AND token = home_qb_id), 1) AS home_qb_idx,
       coalesce((SELECT idx FROM saved WHERE domain = 'qb' AND token = away_qb_id), 1) AS away_qb_idx,
       coalesce((SELECT idx FROM saved WHERE domain = 'coach' AND token = home_coach), 1) AS home_coach_idx,
       coalesce((SELECT idx FROM saved WHERE domain = 'coach' AND token = away_coach), 1) AS away_coach_idx
FROM modelled_games
WHERE season >= 2025
