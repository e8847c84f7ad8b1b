WITH ranks AS (
    SELECT count(*) AS true_rank
    FROM measured_candidates truth JOIN measured_candidates other USING (dataset, wave_key)
    WHERE truth.target = 1 AND other.length <= truth.length
    GROUP BY wave_key
)
SELECT true_rank, count(*) AS n_waves,
       sum(count(*)) OVER (ORDER BY true_rank) / sum(count(*)) OVER () AS top_k_share
FROM ranks
GROUP BY true_rank
