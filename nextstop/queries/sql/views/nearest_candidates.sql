-- The nearest candidate of each open wave.
SELECT *
FROM measured_candidates
WHERE dataset = 'test'
QUALIFY row_number() OVER (PARTITION BY wave_key ORDER BY length, line_id) = 1
