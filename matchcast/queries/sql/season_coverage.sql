-- uses: canonical_games
SELECT season, split, count(*) AS n_games,
       count(*) FILTER (home_score > away_score) AS n_home_wins,
       count(*) FILTER (home_score < away_score) AS n_away_wins,
       count(*) FILTER (home_score = away_score) AS n_ties,
       count(*) - count(home_score + away_score) AS n_unscored,
       count(p_fair) AS n_with_moneylines,
       count(p_fair + spread_line + total_line) AS n_with_all_lines,
       count(*) FILTER (game_id IN (SELECT game_id FROM plays)) AS n_with_plays
FROM canonical_games
WHERE game_type = 'REG'
GROUP BY season, split
