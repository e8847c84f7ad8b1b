-- Distance rows under the column names of a candidate.
SELECT file_date, courier_id, wave_index, tracking_id AS last_tracking_id,
       source_type AS last_action_type, target_tracking_id AS tracking_id,
       target_type AS action_type, leg_distance
FROM stop_distances
