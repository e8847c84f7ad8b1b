-- Candidates with the length of their leg from the last state.
SELECT *, coalesce(leg_distance, 'inf'::DOUBLE) AS length
FROM candidates
LEFT JOIN legs USING (file_date, courier_id, wave_index, last_tracking_id, last_action_type,
                      tracking_id, action_type)
