-- Each scrimmage play once for its offence and once for its defence.
-- uses: flagged_plays
SELECT * FROM (SELECT *, unnest(['off', 'def']) AS side, unnest([posteam, defteam]) AS team FROM flagged_plays)
WHERE team IS NOT NULL
