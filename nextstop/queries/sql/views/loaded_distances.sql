SELECT file_path, line_no, file_date,
       try_cast(field['courier_id'] AS BIGINT) AS courier_id,
       try_cast(field['wave_index'] AS BIGINT) AS wave_index,
       try_cast(field['tracking_id'] AS BIGINT) AS tracking_id,
       field['source_type'] AS source_type,
       try_cast(field['target_tracking_id'] AS BIGINT) AS target_tracking_id,
       field['target_type'] AS target_type,
       try_cast(field['leg_distance'] AS DOUBLE) AS leg_distance
FROM checked_lines
WHERE entity = 'distance' AND verdict = 'good'
