SELECT 'action_' || file_date || '.txt' AS file_name, courier_id, wave_index, tracking_id,
       courier_wave_start_lng, courier_wave_start_lat, nullif(action_type, '') AS action_type,
       last_time + coalesce(leg_distance, 0) / 4 AS expect_time
FROM nearest_candidates
