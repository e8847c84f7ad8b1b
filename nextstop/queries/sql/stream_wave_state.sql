WITH waves AS (
    SELECT dataset, file_date, courier_id, wave_index, count(*) FILTER (NOT pending) AS n_known,
           count(*) FILTER (pending) AS n_pending, max(line_id) FILTER (NOT pending) AS last_line_id
    FROM (SELECT *, dataset = 'test' AND kind = 'candidate' AS pending FROM wave_rows)
    GROUP BY ALL
)
SELECT waves.*, expect_time AS last_time, tracking_id AS last_tracking_id,
       action_type AS last_action_type
FROM waves LEFT JOIN wave_actions ON line_id = last_line_id
