-- Every row of a wave with its place, and what the split makes of it.
SELECT *,
       concat_ws(':', file_date, courier_id, wave_index) AS wave_key,
       CASE WHEN dataset = 'test' THEN if(expect_time = 0, 'candidate', 'history')
            WHEN n < 6 THEN 'short'
            WHEN seq > n - n * 55 // 100 THEN 'candidate'
            ELSE 'history' END AS kind,
       CASE WHEN dataset = 'train' THEN (seq = n - n * 55 // 100 + 1)::INT::DOUBLE END AS target
FROM (
    SELECT *, row_number() OVER (wave ORDER BY line_id) AS seq, count(*) OVER wave AS n
    FROM wave_actions
    WHERE courier_id IS NOT NULL AND wave_index IS NOT NULL
    WINDOW wave AS (PARTITION BY dataset, file_date, courier_id, wave_index)
)
