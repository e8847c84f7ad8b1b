WITH headers AS (
    SELECT file_path, entity,
           list_sort([name FOR name IN expected IF NOT list_contains(fields, name)]) AS missing,
           list_sort([name FOR name IN fields IF NOT list_contains(expected, name)]) AS extra,
           [name FOR name IN fields IF list_contains(expected, name)]
               <> [name FOR name IN expected IF list_contains(fields, name)] AS reordered
    FROM data_lines JOIN declared_columns USING (entity)
    WHERE line_no = 1
)
SELECT file_path, entity, coalesce(array_to_string(missing, ','), '') AS missing_columns,
       coalesce(array_to_string(extra, ','), '') AS extra_columns, reordered,
       count(*) FILTER (verdict = 'empty') AS n_empty,
       count(*) FILTER (verdict = 'bad_width') AS n_bad_width,
       count(*) FILTER (verdict = 'bad_number') AS n_bad_number,
       count(*) FILTER (verdict = 'good') AS n_good
FROM headers LEFT JOIN (SELECT file_path, verdict FROM checked_lines) USING (file_path)
GROUP BY ALL
