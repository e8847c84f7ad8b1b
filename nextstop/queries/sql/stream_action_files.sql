SELECT dataset, file_date, count(DISTINCT file_path) AS n_files, count(*) AS n_rows,
       count(DISTINCT courier_id || ':' || wave_index) AS n_waves,
       count(*) FILTER (expect_time = 0) AS n_zero_time, max(expect_time) AS max_time
FROM loaded_actions
GROUP BY ALL
