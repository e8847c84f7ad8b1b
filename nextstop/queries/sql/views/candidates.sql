-- Numbered candidates with their wave's last state.
SELECT row_number() OVER (ORDER BY dataset DESC, file_date, courier_id, wave_index, line_id) - 1 AS id,
       count(*) OVER (PARTITION BY dataset, wave_key) AS n_candidates, *
FROM wave_rows
LEFT JOIN last_states USING (dataset, file_date, courier_id, wave_index)
WHERE kind = 'candidate'
