WITH found AS (
    SELECT dataset, entity, file_date, try_strptime(file_date, '%Y%m%d') AS day,
           count(DISTINCT file_path) AS n_files,
           count(*) FILTER (line_no > 1 AND line_text <> '') AS n_lines
    FROM data_lines
    WHERE regexp_full_match(file_date, '[0-9]{8}')
    GROUP BY ALL
), calendar AS (
    SELECT dataset, strftime(day, '%Y%m%d') AS file_date,
           unnest(['action', 'order', 'distance', 'courier']) AS entity
    FROM (SELECT dataset, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day
          FROM found GROUP BY dataset)
)
SELECT dataset, entity, file_date, coalesce(n_files, 0) AS n_files, coalesce(n_lines, 0) AS n_lines,
       CASE WHEN n_files IS NULL THEN 'missing' WHEN n_lines = 0 THEN 'empty' ELSE 'ok' END AS status
FROM calendar LEFT JOIN found USING (dataset, entity, file_date)
