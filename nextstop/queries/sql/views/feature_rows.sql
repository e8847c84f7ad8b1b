-- Candidates with every combination of their lookup rows.
SELECT id, line_id, dataset, file_date, courier_id, wave_index, wave_key, tracking_id,
       courier_wave_start_lng, courier_wave_start_lat, action_type, expect_time, target,
       last_time, last_tracking_id, last_action_type, leg_distance, weather_grade, aoi_id,
       shop_id, promise_deliver_time, estimate_pick_time, courier_level, courier_speed
FROM candidates
LEFT JOIN leg_rows USING (file_date, courier_id, wave_index, last_tracking_id, last_action_type,
                          tracking_id, action_type)
LEFT JOIN (SELECT * EXCLUDE (file_date) FROM delivery_orders) USING (tracking_id)
LEFT JOIN courier_days USING (courier_id, file_date)
