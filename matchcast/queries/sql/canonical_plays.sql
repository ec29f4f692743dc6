-- Each play once, with canonical teams.
-- uses: canonical_teams
SELECT p.* REPLACE (o.canonical AS posteam, d.canonical AS defteam)
FROM (SELECT DISTINCT * FROM plays) p
LEFT JOIN canonical_teams o ON o.raw = p.posteam
LEFT JOIN canonical_teams d ON d.raw = p.defteam
