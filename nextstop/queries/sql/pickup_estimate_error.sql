WITH pairs AS (
    SELECT shop_id, expect_time - estimate_pick_time AS error
    FROM wave_actions JOIN delivery_orders USING (tracking_id)
    WHERE action_type = 'PICKUP' AND expect_time > 0 AND estimate_pick_time > 0
      AND shop_id IS NOT NULL
)
SELECT shop_id, count(*) AS n_pairs, avg(abs(error)) AS mae, avg(error) AS bias,
       list(error ORDER BY error)[(count(*) + 1) // 2] AS median_error
FROM pairs
GROUP BY shop_id
