-- uses: named_games, slate_odds_window, latest_events
SELECT game_id, event_id,
       coalesce(g.home_moneyline, e.home_moneyline) AS home_moneyline,
       coalesce(g.away_moneyline, e.away_moneyline) AS away_moneyline,
       coalesce(g.spread_line, e.spread_line) AS spread_line,
       coalesce(g.total_line, e.total_line) AS total_line,
       (g.home_moneyline IS NULL AND e.home_moneyline IS NOT NULL)::INT
           + (g.away_moneyline IS NULL AND e.away_moneyline IS NOT NULL)::INT
           + (g.spread_line IS NULL AND e.spread_line IS NOT NULL)::INT
           + (g.total_line IS NULL AND e.total_line IS NOT NULL)::INT AS n_filled
FROM named_games g
JOIN slate_odds_window USING (season, week)
LEFT JOIN latest_events e
       ON e.home_key = g.home_key AND e.away_key = g.away_key AND commence_at BETWEEN window_start AND window_end
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY abs(epoch(commence_at) - epoch(game_date)), event_id) = 1
