SELECT line_id, dataset, file_date, courier_id, wave_index, wave_key, seq, tracking_id,
       courier_wave_start_lng, courier_wave_start_lat, action_type, expect_time
FROM wave_rows
WHERE kind = 'history'
