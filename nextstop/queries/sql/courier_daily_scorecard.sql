WITH daily AS (
    SELECT courier_id, file_date, count(*) AS n_deliveries,
           count(*) FILTER (deliver_time > promise_time) AS n_late
    FROM deliveries LEFT JOIN deadlines USING (tracking_id)
    WHERE courier_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, coalesce(sum(n_deliveries) OVER last_week, 0)::BIGINT AS week_deliveries,
       coalesce(sum(n_late) OVER last_week, 0)::BIGINT AS week_late,
       rank() OVER (PARTITION BY file_date ORDER BY n_deliveries DESC) AS day_rank
FROM daily
WINDOW last_week AS (PARTITION BY courier_id ORDER BY strptime(file_date, '%Y%m%d')
                     RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
