SELECT expect_time // 3600 * 3600 AS hour_start, courier_id,
       count(*) FILTER (action_type = 'PICKUP') AS n_pickups,
       count(*) FILTER (action_type = 'DELIVERY') AS n_deliveries,
       count(*) - n_pickups - n_deliveries AS n_other
FROM wave_actions
WHERE courier_id IS NOT NULL AND expect_time > 0
GROUP BY hour_start, courier_id
