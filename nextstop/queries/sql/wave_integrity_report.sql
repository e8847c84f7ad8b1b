WITH checked AS (
    SELECT *,
           row_number() OVER (PARTITION BY dataset, wave_key, tracking_id, action_type
                              ORDER BY line_id) AS visit_no,
           lag(if(expect_time > 0, expect_time, NULL) IGNORE NULLS) OVER (
               PARTITION BY dataset, wave_key ORDER BY line_id) AS previous_time,
           count(*) FILTER (action_type = 'PICKUP') OVER (
               PARTITION BY dataset, wave_key, tracking_id ORDER BY line_id) AS n_pickups
    FROM wave_rows
)
SELECT dataset, file_date, courier_id, wave_index, count(*) AS n_rows,
       count(*) FILTER (visit_no > 1 AND tracking_id IS NOT NULL AND action_type IS NOT NULL)
           AS n_repeated,
       count(*) FILTER (expect_time > 0 AND expect_time < previous_time) AS n_backward,
       count(*) FILTER ((expect_time > 0 OR dataset = 'test' AND expect_time = 0) IS NOT TRUE)
           AS n_untimed,
       count(*) FILTER (tracking_id IS NULL OR (action_type IN ('PICKUP', 'DELIVERY')) IS NOT TRUE)
           AS n_odd_stop,
       count(tracking_id) FILTER (expect_time > 0 AND action_type = 'DELIVERY' AND n_pickups = 0)
           AS n_unpicked
FROM checked
GROUP BY ALL
HAVING n_repeated + n_backward + n_untimed + n_odd_stop + n_unpicked > 0
