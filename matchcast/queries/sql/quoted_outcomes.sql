-- One row per outcome of a snapshot, with its place in the three lists and the line it quotes, if any.
-- uses: snapshots
WITH entries AS (
    SELECT * EXCLUDE (bookmakers), unnest(bookmakers) AS entry, generate_subscripts(bookmakers, 1) AS entry_no
    FROM snapshots
),
markets AS (
    SELECT * EXCLUDE (entry), entry.key AS bookmaker,
           unnest(entry.markets) AS market, generate_subscripts(entry.markets, 1) AS market_no
    FROM entries
),
outcomes AS (
    SELECT * EXCLUDE (market), market.key AS kind,
           unnest(market.outcomes) AS outcome, generate_subscripts(market.outcomes, 1) AS outcome_no
    FROM markets
)
SELECT snapshot_id, event_id, fetched_at, commence_at, bookmaker, entry_no, [entry_no, market_no, outcome_no] AS place,
       trim(regexp_replace(regexp_replace(lower(coalesce(outcome.name, '')), '[^a-z0-9 ]', '', 'g'),
                           ' +', ' ', 'g')) AS named,
       CASE WHEN kind = 'h2h' AND named = home_key THEN outcome.price END AS home_price,
       CASE WHEN kind = 'h2h' AND named = away_key AND named <> home_key THEN outcome.price END AS away_price,
       CASE WHEN kind = 'spreads' AND named = home_key THEN outcome.point END AS spread,
       CASE WHEN kind = 'totals' AND outcome_no = 1 THEN outcome.point END AS total
FROM outcomes
