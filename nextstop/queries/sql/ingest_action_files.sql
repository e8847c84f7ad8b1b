SELECT file_path, line_no, file_date, dataset,
       CASE WHEN courier_id IS NOT NULL AND wave_index IS NOT NULL THEN row_number() OVER (
           PARTITION BY dataset, file_date, courier_id, wave_index ORDER BY file_path, line_no
       ) END AS seq,
       * EXCLUDE (file_path, line_no, file_date, dataset)
FROM loaded_actions
