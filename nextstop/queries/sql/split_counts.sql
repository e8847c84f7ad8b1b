SELECT coalesce(a.dataset, 'all') AS dataset, coalesce(a.file_date, 'all') AS file_date,
       count(*) AS n_rows, count(*) FILTER (seq = 1) AS n_waves,
       count(*) FILTER (kind = 'candidate') AS n_candidates,
       count(*) FILTER (kind = 'history') AS n_history,
       count(*) FILTER (kind = 'short') AS n_short, count(*) FILTER (kind IS NULL) AS n_keyless
FROM wave_actions a LEFT JOIN wave_rows USING (line_id)
GROUP BY ROLLUP (a.dataset, a.file_date)
