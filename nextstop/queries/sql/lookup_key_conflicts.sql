WITH keyed AS (
    SELECT 'delivery_orders' AS table_name, tracking_id IS NOT NULL AS is_key, count(*) AS n,
           count(DISTINCT (weather_grade, aoi_id, shop_id, promise_deliver_time,
                           estimate_pick_time, order_note, file_date)) AS variants
    FROM delivery_orders
    GROUP BY tracking_id
    UNION ALL
    SELECT 'courier_days', courier_id IS NOT NULL, count(*),
           count(DISTINCT (courier_level, courier_speed))
    FROM courier_days
    GROUP BY courier_id, file_date
    UNION ALL
    SELECT 'stop_distances',
           (source_type || target_type || courier_id || wave_index || tracking_id
                        || target_tracking_id) IS NOT NULL,
           count(*), count(DISTINCT [leg_distance])
    FROM stop_distances
    GROUP BY file_date, courier_id, wave_index, tracking_id, source_type, target_tracking_id,
             target_type
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
       sum(if(NOT is_key, n, 0))::BIGINT AS n_null_key, count(*) FILTER (is_key) AS n_keys,
       count(*) FILTER (is_key AND n > 1) AS n_repeated,
       count(*) FILTER (is_key AND variants > 1) AS n_conflicting,
       max(if(is_key, n, 0)) AS max_rows
FROM (SELECT unnest(['delivery_orders', 'courier_days', 'stop_distances']) AS table_name)
LEFT JOIN keyed USING (table_name)
GROUP BY table_name
