SELECT tracking_id, weather_grade, aoi_id, shop_id, promise_deliver_time, estimate_pick_time,
       order_note, file_date, min(file_date) OVER (PARTITION BY tracking_id) AS first_date
FROM delivery_orders
WHERE tracking_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tracking_id
    ORDER BY file_date DESC, promise_deliver_time DESC NULLS LAST,
             estimate_pick_time DESC NULLS LAST, weather_grade DESC NULLS LAST,
             aoi_id DESC NULLS LAST, shop_id DESC NULLS LAST, order_note DESC NULLS LAST
) = 1
