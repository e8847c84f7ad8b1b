WITH done AS (
    SELECT tracking_id, count(*) AS n,
           min(expect_time) FILTER (expect_time > 0 AND action_type = 'PICKUP') AS pick_time,
           min(expect_time) FILTER (expect_time > 0 AND action_type = 'DELIVERY') AS deliver_time
    FROM wave_actions
    WHERE tracking_id IS NOT NULL
    GROUP BY tracking_id
)
SELECT tracking_id, deadlines.tracking_id IS NOT NULL AS listed, coalesce(n, 0) AS n_actions,
       estimate_time, promise_time, pick_time, deliver_time,
       deliver_time - promise_time AS late_seconds,
       CASE WHEN deliver_time IS NOT NULL THEN 'delivered' WHEN pick_time IS NOT NULL THEN 'picked'
            WHEN n > 0 THEN 'waiting' ELSE 'unassigned' END AS status
FROM done FULL JOIN deadlines USING (tracking_id)
