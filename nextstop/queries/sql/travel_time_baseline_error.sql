WITH speeds AS (
    SELECT courier_id, file_date, max(courier_speed) AS speed FROM courier_days GROUP BY ALL
), errors AS (
    SELECT file_date, CASE WHEN expect_time > 0 AND last_time > 0 AND speed > 0
                           THEN abs(expect_time - (last_time + leg_distance / speed)) END AS error
    FROM measured_candidates LEFT JOIN speeds USING (courier_id, file_date)
    WHERE target = 1
)
SELECT coalesce(file_date, 'all') AS file_date, count(*) AS n_waves, count(error) AS n_scored,
       avg(error) AS mae
FROM errors
GROUP BY ROLLUP (errors.file_date)
