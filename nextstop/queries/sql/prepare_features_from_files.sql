WITH placed AS (
    SELECT *, row_number() OVER (wave ORDER BY file_path, line_no) AS seq, count(*) OVER wave AS n
    FROM loaded_actions
    WHERE file_date IS NOT NULL AND courier_id IS NOT NULL AND wave_index IS NOT NULL
    WINDOW wave AS (PARTITION BY dataset, file_date, courier_id, wave_index)
), kept AS (
    SELECT *, if(dataset = 'test', expect_time IS NOT DISTINCT FROM 0,
                 seq > n - n * 55 // 100) AS is_candidate
    FROM placed
    WHERE dataset = 'test' OR n >= 6
), states AS (
    SELECT dataset, file_date, courier_id, wave_index, expect_time AS last_time,
           tracking_id AS last_tracking_id, action_type AS last_action_type
    FROM kept
    WHERE NOT is_candidate
    QUALIFY seq = max(seq) OVER (PARTITION BY dataset, file_date, courier_id, wave_index)
), stated AS (
    SELECT * FROM kept LEFT JOIN states USING (dataset, file_date, courier_id, wave_index)
    WHERE is_candidate
)
SELECT a.file_path, a.line_no, dataset, a.file_date, a.courier_id, a.wave_index, a.tracking_id,
       action_type, expect_time,
       CASE WHEN dataset = 'train' THEN (seq = n - n * 55 // 100 + 1)::INT::DOUBLE END AS target,
       last_time, last_tracking_id, last_action_type, leg_distance, weather_grade, aoi_id, shop_id,
       promise_deliver_time, estimate_pick_time, courier_level, courier_speed, vehicle
FROM stated a
LEFT JOIN loaded_distances d
       ON d.file_date = a.file_date AND d.courier_id = a.courier_id AND d.wave_index = a.wave_index
      AND d.tracking_id = last_tracking_id AND source_type = last_action_type
      AND target_tracking_id = a.tracking_id AND target_type = action_type
LEFT JOIN loaded_orders o ON o.tracking_id = a.tracking_id
LEFT JOIN loaded_couriers c ON c.courier_id = a.courier_id AND c.file_date = a.file_date
