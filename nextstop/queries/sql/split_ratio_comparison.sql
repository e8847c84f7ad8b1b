WITH waves AS (
    SELECT *, n * ratio_percent // 100 AS k
    FROM (SELECT unnest([55, 60]) AS ratio_percent, file_date, n
          FROM wave_rows WHERE dataset = 'train' AND seq = 1)
)
SELECT ratio_percent, file_date, count(*) AS n_waves, count(*) FILTER (k >= 3) AS n_kept,
       sum(if(k >= 3, k, 0))::BIGINT AS n_candidates,
       sum(if(k >= 3, n - k, 0))::BIGINT AS n_history
FROM waves
GROUP BY ALL
