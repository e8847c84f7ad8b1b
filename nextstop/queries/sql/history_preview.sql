SELECT row_number() OVER (ORDER BY dataset DESC, file_date, courier_id, wave_index, line_id) AS sort_no,
       line_id, dataset, file_date, courier_id, wave_index, tracking_id, action_type, expect_time
FROM wave_rows
WHERE kind = 'history'
QUALIFY sort_no <= 5
