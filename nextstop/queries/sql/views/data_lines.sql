-- The lines of the data files, split into unquoted fields.
SELECT *, split_part(file_path, '/', 1) AS dataset, split_part(file_path, '/', 2) AS entity,
       string_split(split_part(split_part(file_path, '/', 3), '.', 1), '_')[2] AS file_date,
       [if(regexp_full_match(field, '".*"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM file_lines
WHERE regexp_full_match(file_path, '(train|test)/(action|order|distance|courier)/[^/]+')
