-- uses: modelled_games, weekly_epa
WITH form AS (
    SELECT season, week, team,
           IF(count(pass_epa_pp) OVER w >= 3, avg(pass_epa_pp) OVER w, NULL) AS offence,
           IF(count(def_pass_epa_pp) OVER w >= 3, avg(def_pass_epa_pp) OVER w, NULL) AS defence
    FROM weekly_epa
    WINDOW w AS (PARTITION BY team ORDER BY season, week ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
)
SELECT (row_number() OVER (ORDER BY abs(h.offence - a.defence) DESC, game_id))::INT AS mismatch_rank,
       game_id, g.season, g.week, home_team, away_team,
       h.offence AS home_pass_epa_pp_l8, a.defence AS away_def_pass_epa_pp_l8, h.offence - a.defence AS pass_mismatch
FROM modelled_games g
JOIN form h ON (h.season, h.week, h.team) = (g.season, g.week, home_team)
JOIN form a ON (a.season, a.week, a.team) = (g.season, g.week, away_team)
WHERE pass_mismatch IS NOT NULL
QUALIFY mismatch_rank <= 10
