-- Plays with a win probability in decided games, and whether their offence went on to win.
-- uses: canonical_plays, canonical_games
SELECT p.season, wp, game_seconds_remaining, IF(posteam = home_team, g.y, 1 - g.y) AS y
FROM canonical_plays p JOIN canonical_games g USING (game_id)
WHERE wp IS NOT NULL AND game_type = 'REG' AND g.y IS NOT NULL AND (posteam = home_team) <> (posteam = away_team)
