-- The last history row of each wave.
SELECT dataset, file_date, courier_id, wave_index, count(*) OVER wave AS n_history,
       line_id AS last_line_id, expect_time AS last_time,
       tracking_id AS last_tracking_id, action_type AS last_action_type
FROM wave_rows
WHERE kind = 'history'
WINDOW wave AS (PARTITION BY dataset, wave_key)
QUALIFY line_id = max(line_id) OVER wave
