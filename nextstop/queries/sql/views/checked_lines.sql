-- The lines after each header, with a verdict and, if good, their fields by name.
SELECT *, CASE
    WHEN line_text = '' THEN 'empty'
    WHEN field IS NULL THEN 'bad_width'
    WHEN list_bool_or([NOT regexp_full_match(field[name], '[+-]?[0-9]+')
                       OR try_cast(field[name] AS BIGINT) IS NULL
                       FOR name IN bigints IF field[name] IS NOT NULL]) THEN 'bad_number'
    WHEN list_bool_or([NOT regexp_full_match(field[name],
                                             '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       OR NOT coalesce(isfinite(try_cast(field[name] AS DOUBLE)), false)
                       FOR name IN doubles IF field[name] IS NOT NULL]) THEN 'bad_number'
    ELSE 'good' END AS verdict
FROM (
    SELECT *, CASE WHEN len(fields) = len(header)
                   THEN map(header, [nullif(text, '') FOR text IN fields]) END AS field
    FROM data_lines
    JOIN (SELECT file_path, fields AS header FROM data_lines WHERE line_no = 1) USING (file_path)
    JOIN declared_columns USING (entity)
    WHERE line_no > 1
)
