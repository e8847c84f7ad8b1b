WITH gaps AS (
    SELECT *, expect_time - lag(expect_time) OVER (PARTITION BY courier_id ORDER BY expect_time) AS gap
    FROM wave_actions
    WHERE courier_id IS NOT NULL AND expect_time > 0
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY courier_id ORDER BY expect_time)
                  AS session_no
    FROM gaps
)
SELECT courier_id, min(expect_time) AS start_time, max(expect_time) AS end_time,
       count(*) AS n_actions, count(DISTINCT file_date || ':' || wave_index) AS n_waves
FROM numbered
GROUP BY courier_id, session_no
