-- Injury reports that name a team, under its canonical code.
-- uses: canonical_teams
SELECT i.* REPLACE (canonical AS team), coalesce(upper(status) IN ('OUT', 'DOUBTFUL'), false) AS is_absent
FROM injuries i JOIN canonical_teams ON raw = i.team
