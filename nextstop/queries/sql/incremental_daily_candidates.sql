WITH latest AS (
    SELECT tracking_id, file_date AS order_date, promise_deliver_time, estimate_pick_time
    FROM delivery_orders
    QUALIFY row_number() OVER (
        PARTITION BY tracking_id
        ORDER BY file_date DESC, promise_deliver_time DESC NULLS LAST,
                 estimate_pick_time DESC NULLS LAST) = 1
)
SELECT line_id, dataset, file_date, courier_id, wave_index, tracking_id, action_type, target,
       order_date, promise_deliver_time, estimate_pick_time
FROM candidates LEFT JOIN latest USING (tracking_id)
