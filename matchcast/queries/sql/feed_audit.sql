WITH known AS (
    SELECT 'schedules' AS feed, * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM schedules) ON COLUMNS(*))
    UNION ALL SELECT 'plays', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM plays) ON COLUMNS(*))
    UNION ALL SELECT 'injuries', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM injuries) ON COLUMNS(*))
    UNION ALL SELECT 'teams', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM teams) ON COLUMNS(*))
)
SELECT feed, column_name,
       CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(split_part(c.data_type, ' ', 1)) END AS data_type,
       -- Every feed has a column that is never null.
       max(value) OVER (PARTITION BY feed) AS n_rows,
       n_rows - value AS n_null,
       round_even(1000 * n_null / nullif(n_rows, 0), 0) / 1000 AS null_frac
FROM known JOIN information_schema.columns c ON table_name = feed AND column_name = name
