SELECT id, line_id, dataset, file_date, courier_id, wave_index, wave_key, tracking_id,
       courier_wave_start_lng, courier_wave_start_lat, action_type, expect_time, target
FROM measured_candidates
QUALIFY row_number() OVER (
    PARTITION BY dataset, wave_key
    ORDER BY target DESC, floor(coalesce(leg_distance, 100000) / 500), line_id
) = 1
