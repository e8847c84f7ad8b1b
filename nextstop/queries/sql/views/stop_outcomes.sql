-- The earliest usable report of each stop.
SELECT *
FROM action_outcomes
WHERE done_time > 0
QUALIFY row_number() OVER (PARTITION BY file_date, courier_id, wave_index, tracking_id, action_type
                           ORDER BY done_time, report_id) = 1
