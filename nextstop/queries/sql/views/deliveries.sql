-- The first timed delivery line of each order.
SELECT tracking_id, courier_id, file_date, expect_time AS deliver_time
FROM wave_actions
WHERE action_type = 'DELIVERY' AND expect_time > 0 AND tracking_id IS NOT NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY tracking_id)
