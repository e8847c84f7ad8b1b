SELECT file_path, line_no, file_date,
       try_cast(field['courier_id'] AS BIGINT) AS courier_id,
       try_cast(field['courier_level'] AS BIGINT) AS courier_level,
       try_cast(field['courier_speed'] AS DOUBLE) AS courier_speed,
       field['vehicle'] AS vehicle
FROM checked_lines
WHERE entity = 'courier' AND verdict = 'good'
