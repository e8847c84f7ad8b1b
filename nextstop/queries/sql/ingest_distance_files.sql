SELECT file_path, line_no, file_date,
       file_date || ':' || courier_id || ':' || wave_index AS wave_key,
       * EXCLUDE (file_path, line_no, file_date)
FROM loaded_distances
