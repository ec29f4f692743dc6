-- Regular-season games without ties, played or not.
-- uses: canonical_games
SELECT * REPLACE (
    coalesce(lower(trim(roof, E' \t\r\n')), 'UNK') AS roof,
    coalesce(lower(trim(surface, E' \t\r\n')), 'UNK') AS surface
)
FROM canonical_games
WHERE game_type = 'REG' AND NOT coalesce(home_score = away_score, false)
