WITH places AS (
    SELECT tracking_id, min(shop_id) AS shop, min(aoi_id) AS area FROM delivery_orders GROUP BY 1
),
done AS (
    SELECT tracking_id AS order_id, action_type AS action, courier_id AS courier, shop, area,
           expect_time AS known_at,
           expect_time - if(action_type = 'PICKUP', estimate_time, promise_time) AS delay
    FROM wave_actions JOIN deadlines USING (tracking_id) JOIN places USING (tracking_id)
    WHERE expect_time > 0 AND action_type IN ('PICKUP', 'DELIVERY')
    QUALIFY row_number() OVER (PARTITION BY tracking_id, action_type ORDER BY expect_time, line_id) = 1
),
known AS (
    SELECT c.line_id, c.dataset, c.file_date, c.courier_id, c.wave_index, c.last_time,
           CASE WHEN action = 'PICKUP' AND done.shop = places.shop THEN delay END AS of_shop,
           CASE WHEN action = 'DELIVERY' AND done.area = places.area THEN delay END AS of_area,
           CASE WHEN action = 'DELIVERY' AND courier = c.courier_id THEN delay END AS of_courier
    FROM candidates c
    LEFT JOIN places USING (tracking_id)
    LEFT JOIN done ON known_at < c.last_time AND order_id IS DISTINCT FROM c.tracking_id
)
SELECT line_id, dataset, file_date, courier_id, wave_index, last_time,
       count(of_shop) AS n_shop, avg(of_shop) AS shop_delay,
       count(of_area) AS n_area, avg(of_area) AS area_delay,
       count(of_courier) AS n_courier, avg(of_courier) AS courier_delay
FROM known
GROUP BY ALL
