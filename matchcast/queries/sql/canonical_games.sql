-- The schedule with canonical teams, valid dates, labels, splits and market probabilities.
-- uses: canonical_teams
SELECT s.* REPLACE (h.canonical AS home_team, a.canonical AS away_team),
       CASE WHEN regexp_full_match(gameday, '\d{4}-\d\d-\d\d') THEN try_cast(gameday AS DATE) END AS game_date,
       CASE WHEN home_score <> away_score THEN (home_score > away_score)::INT END AS y,
       CASE WHEN season BETWEEN 2018 AND 2022 THEN 'train' WHEN season = 2023 THEN 'valid'
            WHEN season = 2024 THEN 'test' END AS split,
       CASE WHEN home_moneyline < 0 THEN -home_moneyline / (100 - home_moneyline)
            ELSE 100 / (home_moneyline + 100) END AS p_home_raw,
       CASE WHEN away_moneyline < 0 THEN -away_moneyline / (100 - away_moneyline)
            ELSE 100 / (away_moneyline + 100) END AS p_away_raw,
       p_home_raw / (p_home_raw + p_away_raw) AS p_fair,
       coalesce(p_fair, 1 / (1 + exp(spread_line / 6))) AS p_market
FROM schedules s
JOIN canonical_teams h ON h.raw = s.home_team
JOIN canonical_teams a ON a.raw = s.away_team
