SELECT line_id, a.file_date, a.courier_id, a.wave_index,
       row_number() OVER (wave ORDER BY kind = 'candidate', done_time, report_id, line_id) AS seq,
       a.tracking_id, a.action_type, coalesce(done_time, a.expect_time) AS expect_time, report_id,
       bool_and(kind != 'candidate' OR report_id IS NOT NULL) OVER wave AS closed
FROM wave_rows a
LEFT JOIN stop_outcomes o
    ON kind = 'candidate' AND a.file_date = o.file_date AND a.courier_id = o.courier_id
   AND a.wave_index = o.wave_index AND a.tracking_id = o.tracking_id AND a.action_type = o.action_type
WHERE dataset = 'test'
WINDOW wave AS (PARTITION BY wave_key)
