-- Two rows per game.
-- uses: canonical_games
SELECT game_id, season, week, game_type, game_date, home_team AS host,
       unnest(['home', 'away']) AS side,
       unnest([home_team, away_team]) AS team,
       unnest([home_qb_id, away_qb_id]) AS qb_id,
       unnest([home_coach, away_coach]) AS coach,
       unnest([home_score - away_score, away_score - home_score]) AS margin
FROM canonical_games
