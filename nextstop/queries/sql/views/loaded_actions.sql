SELECT file_path, line_no, file_date, dataset,
       try_cast(field['courier_id'] AS BIGINT) AS courier_id,
       try_cast(field['wave_index'] AS BIGINT) AS wave_index,
       try_cast(field['tracking_id'] AS BIGINT) AS tracking_id,
       try_cast(field['courier_wave_start_lng'] AS DOUBLE) AS courier_wave_start_lng,
       try_cast(field['courier_wave_start_lat'] AS DOUBLE) AS courier_wave_start_lat,
       field['action_type'] AS action_type,
       try_cast(field['expect_time'] AS BIGINT) AS expect_time
FROM checked_lines
WHERE entity = 'action' AND verdict = 'good'
