WITH inputs AS (
    SELECT dataset = 'train' AS is_train,
           unnest(['leg_distance', 'courier_level', 'courier_speed', 'last_time',
                   'promise_deliver_time', 'estimate_pick_time']) AS feature,
           unnest([leg_distance, courier_level, courier_speed, last_time,
                   promise_deliver_time, estimate_pick_time]::DOUBLE[]) AS x
    FROM feature_rows
), shares AS (
    SELECT *,
           count(x) FILTER (is_train) OVER upto / nullif(count(x) FILTER (is_train) OVER whole, 0)
           - count(x) FILTER (NOT is_train) OVER upto
             / nullif(count(x) FILTER (NOT is_train) OVER whole, 0) AS gap
    FROM inputs
    WINDOW whole AS (PARTITION BY feature), upto AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, avg((x IS NULL)::INT) FILTER (is_train) AS train_null_share,
       avg((x IS NULL)::INT) FILTER (NOT is_train) AS test_null_share,
       avg(x) FILTER (is_train) AS train_mean, avg(x) FILTER (NOT is_train) AS test_mean,
       max(abs(gap)) AS max_gap
FROM (SELECT unnest(['leg_distance', 'courier_level', 'courier_speed', 'last_time',
                     'promise_deliver_time', 'estimate_pick_time']) AS feature)
LEFT JOIN shares USING (feature)
GROUP BY feature
