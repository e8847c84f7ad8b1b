SELECT file_date, courier_id, wave_index, line_id, tracking_id, action_type, leg_distance,
       last_line_id, last_time, n_candidates
FROM nearest_candidates
