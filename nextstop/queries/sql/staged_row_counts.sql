WITH staged AS (
    SELECT 'candidates' AS table_name, dataset FROM candidates
    UNION ALL SELECT 'history', dataset FROM wave_rows WHERE kind = 'history'
    UNION ALL SELECT 'features', dataset FROM feature_rows
)
SELECT table_name, count(dataset) AS n_rows, count(*) FILTER (dataset = 'train') AS n_train,
       count(*) FILTER (dataset = 'test') AS n_test
FROM (VALUES ('candidates'), ('history'), ('features')) AS names(table_name)
LEFT JOIN staged USING (table_name)
GROUP BY table_name
