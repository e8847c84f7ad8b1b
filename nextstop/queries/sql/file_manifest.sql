SELECT *, row_number() OVER (ORDER BY category, path) AS sort_no
FROM (
    SELECT DISTINCT file_path AS path,
           split_part(string_split(file_path, '/')[-1], '.', 1) AS category
    FROM file_lines
    WHERE starts_with(file_path, 'train/') AND ends_with(file_path, '.txt')
)
