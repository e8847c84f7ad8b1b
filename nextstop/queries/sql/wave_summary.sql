WITH changes AS (
    SELECT dataset, wave_key, line_id,
           CASE action_type WHEN 'PICKUP' THEN 1 WHEN 'DELIVERY' THEN -1 ELSE 0 END AS change
    FROM wave_rows
    WHERE expect_time > 0 AND tracking_id IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY dataset, wave_key, tracking_id, action_type)
), loads AS (
    SELECT line_id, change,
           sum(change) OVER (PARTITION BY dataset, wave_key ORDER BY line_id) AS on_board
    FROM changes
)
SELECT dataset, file_date, courier_id, wave_index, count(*) AS n_rows,
       count(DISTINCT tracking_id) AS n_orders,
       min(expect_time) FILTER (expect_time > 0) AS start_time,
       max(expect_time) FILTER (expect_time > 0) AS end_time,
       greatest(max(on_board), 0)::BIGINT AS peak_load, coalesce(sum(change), 0)::BIGINT AS end_load
FROM wave_rows LEFT JOIN loads USING (line_id)
GROUP BY ALL
