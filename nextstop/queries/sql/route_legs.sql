WITH moves AS (
    SELECT *, lag(line_id) OVER wave AS from_line_id, lag(tracking_id) OVER wave AS last_tracking_id,
           lag(action_type) OVER wave AS last_action_type,
           expect_time - lag(expect_time) OVER wave AS duration_seconds
    FROM wave_rows
    WHERE expect_time > 0
    WINDOW wave AS (PARTITION BY dataset, wave_key ORDER BY line_id)
)
SELECT line_id, from_line_id, dataset, file_date, courier_id, wave_index, leg_distance,
       duration_seconds, if(duration_seconds > 0, leg_distance / duration_seconds, NULL) AS speed
FROM moves NATURAL LEFT JOIN legs
WHERE from_line_id IS NOT NULL
