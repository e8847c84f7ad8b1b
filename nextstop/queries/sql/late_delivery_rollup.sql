WITH delays AS (
    SELECT deliver_time - promise_time AS delay,
           coalesce((SELECT min(weather_grade) FROM delivery_orders o
                     WHERE o.tracking_id = d.tracking_id), 'nan') AS weather,
           coalesce((SELECT max(courier_level)::VARCHAR FROM courier_days c
                     WHERE c.courier_id = d.courier_id AND c.file_date = d.file_date), 'nan') AS grade
    FROM deliveries d JOIN deadlines USING (tracking_id)
    WHERE promise_time IS NOT NULL
)
SELECT ['both', 'weather', 'level', 'total'][grouping(weather, grade) + 1] AS grain,
       coalesce(weather, 'all') AS weather_grade, coalesce(grade, 'all') AS courier_level,
       count(*) AS n_orders, count(*) FILTER (delay > 0) AS n_late, n_late / n_orders AS late_share,
       avg(delay) FILTER (delay > 0) AS mean_late_seconds
FROM delays
GROUP BY CUBE (weather, grade)
HAVING n_orders > 0
