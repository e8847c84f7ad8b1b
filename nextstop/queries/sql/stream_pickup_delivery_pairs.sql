SELECT p.line_id AS pick_line_id, d.line_id AS deliver_line_id, tracking_id, courier_id,
       p.expect_time AS pick_time, d.expect_time - p.expect_time AS ride_seconds
FROM wave_actions p JOIN wave_actions d USING (tracking_id, courier_id)
WHERE p.action_type = 'PICKUP' AND d.action_type = 'DELIVERY'
  AND p.expect_time > 0 AND d.expect_time > 0 AND ride_seconds BETWEEN 0 AND 14400
