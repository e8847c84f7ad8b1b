WITH judged AS (
    SELECT line_id, done_time, min(done_time) OVER (PARTITION BY wave_key) AS next_time
    FROM candidates
    LEFT JOIN stop_outcomes USING (file_date, courier_id, wave_index, tracking_id, action_type)
    WHERE dataset = 'test'
)
SELECT coalesce(file_date, 'all') AS file_date, count(*) AS n_forecasts, count(next_time) AS n_scored,
       count(*) FILTER (done_time = next_time AND action_type != '') AS n_hits,
       n_hits / nullif(n_scored, 0) AS accuracy, count(last_time - next_time) AS n_timed,
       avg(abs(last_time + coalesce(leg_distance, 0) / 4 - next_time)) AS mae
FROM nearest_candidates
JOIN judged USING (line_id)
GROUP BY ROLLUP (file_date)
