SELECT id, line_id, dataset, file_date, courier_id, wave_index, wave_key, tracking_id,
       courier_wave_start_lng, courier_wave_start_lat, action_type, expect_time, target
FROM candidates
