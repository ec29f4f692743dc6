-- Every team, quarterback and coach of the modelled games, with the season in which it first appears.
-- uses: modelled_games
SELECT domain, token, min(season) AS first_season
FROM (
    SELECT season, unnest(['team', 'team', 'qb', 'qb', 'coach', 'coach']) AS domain,
           unnest([home_team, away_team, home_qb_id, away_qb_id, home_coach, away_coach]) AS token
    FROM modelled_games
)
WHERE token NOT IN ('<PAD>', '<UNK>')
GROUP BY ALL
