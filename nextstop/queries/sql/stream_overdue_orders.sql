WITH seen AS (
    SELECT tracking_id,
           min(expect_time) FILTER (action_type = 'DELIVERY' AND expect_time > 0) AS deliver_time,
           max(max(expect_time)) OVER () AS clock
    FROM wave_actions
    GROUP BY tracking_id
)
SELECT tracking_id, promise_time, deliver_time,
       coalesce(deliver_time, clock) - promise_time AS overdue_seconds,
       if(deliver_time IS NULL, 'open', 'late') AS status
FROM seen JOIN deadlines USING (tracking_id)
WHERE overdue_seconds > 0
