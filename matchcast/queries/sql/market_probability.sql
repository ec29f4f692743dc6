-- uses: canonical_games
SELECT game_id,
       CASE WHEN p_fair IS NOT NULL THEN 'moneyline' WHEN p_market IS NOT NULL THEN 'spread' ELSE 'none' END AS source,
       p_home_raw, p_away_raw, p_home_raw + p_away_raw - 1 AS overround, p_market,
       IF(p_market IS NULL, NULL, ln(inside / (1 - inside))) AS market_logit,
       IF(p_market IS NULL, NULL, least(greatest(market_logit, -2.5), 2.5)) AS capped_logit
FROM (SELECT *, least(greatest(p_market, 1e-9), 1 - 1e-9) AS inside FROM canonical_games)
