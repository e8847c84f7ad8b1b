SELECT line_id, file_date, courier_id, wave_index, tracking_id, action_type,
       CASE action_type WHEN 'PICKUP' THEN estimate_time
                        WHEN 'DELIVERY' THEN promise_time END AS due_time,
       (row_number() OVER (PARTITION BY wave_key ORDER BY due_time NULLS LAST, line_id) = 1)::INT
           AS label
FROM candidates LEFT JOIN deadlines USING (tracking_id)
WHERE dataset = 'test'
