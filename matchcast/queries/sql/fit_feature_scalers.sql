-- uses: feature_values
WITH training AS (SELECT * FROM feature_values WHERE season BETWEEN 2018 AND 2022),
means AS (SELECT feature, coalesce(avg(x), 0) AS mean FROM training GROUP BY feature)
SELECT block, feature, count(*) - count(x) AS n_missing, mean,
       IF(stddev_pop(coalesce(x, mean)) < 1e-9, 1, stddev_pop(coalesce(x, mean))) AS scale
FROM training JOIN means USING (feature)
GROUP BY block, feature, mean
