-- uses: flagged_plays
SELECT game_id, posteam AS team, count(*) AS n_plays, sum(p.play_sec) AS play_sec, count(DISTINCT drive) AS drive_count,
       60 * n_plays / nullif(sum(p.play_sec), 0) AS tempo_pace
FROM flagged_plays p
WHERE posteam IS NOT NULL
GROUP BY game_id, posteam
