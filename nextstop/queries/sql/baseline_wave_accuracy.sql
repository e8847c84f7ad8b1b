WITH shortest AS (
    SELECT * FROM measured_candidates
    WHERE dataset = 'train'
    QUALIFY length = min(length) OVER (PARTITION BY wave_key)
), waves AS (
    SELECT file_date, wave_key, n_candidates, avg(target) AS hit FROM shortest GROUP BY ALL
)
SELECT coalesce(file_date, 'all') AS file_date, count(*) AS n_waves, avg(hit) AS accuracy,
       avg(1 / n_candidates) AS chance
FROM waves
GROUP BY ROLLUP (waves.file_date)
