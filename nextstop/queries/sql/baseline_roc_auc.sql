-- The Mann-Whitney statistic, from the mid-ranks of the positives.
WITH pooled AS (
    SELECT unnest([file_date, 'all']) AS file_date, target, length
    FROM measured_candidates
    WHERE dataset = 'train'
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY file_date ORDER BY length DESC)
              + (count(*) OVER (PARTITION BY file_date, length) - 1) / 2 AS mid_rank
    FROM pooled
)
SELECT file_date, count(*) FILTER (target = 1) AS n_positive,
       count(*) FILTER (target = 0) AS n_negative,
       (sum(mid_rank * target) - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative) AS auc
FROM ranked
GROUP BY file_date
