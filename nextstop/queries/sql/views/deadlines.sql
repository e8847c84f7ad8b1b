-- The earliest estimate and promise of each order.
SELECT tracking_id, min(estimate_pick_time) AS estimate_time,
       min(promise_deliver_time) AS promise_time
FROM delivery_orders
WHERE tracking_id IS NOT NULL
GROUP BY tracking_id
