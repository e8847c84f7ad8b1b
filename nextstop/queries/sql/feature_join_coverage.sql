WITH matched AS (
    SELECT dataset, file_date, last_line_id,
           (SELECT count(*) FROM leg_rows d
            WHERE d.file_date = c.file_date AND d.courier_id = c.courier_id
              AND d.wave_index = c.wave_index AND d.last_tracking_id = c.last_tracking_id
              AND d.last_action_type = c.last_action_type AND d.tracking_id = c.tracking_id
              AND d.action_type = c.action_type) AS n_legs,
           (SELECT count(*) FROM delivery_orders o WHERE o.tracking_id = c.tracking_id) AS n_orders,
           (SELECT count(*) FROM courier_days r
            WHERE r.courier_id = c.courier_id AND r.file_date = c.file_date) AS n_rosters
    FROM candidates c
), fanned AS (
    SELECT *, greatest(n_legs, 1) * greatest(n_orders, 1) * greatest(n_rosters, 1) AS fan_out
    FROM matched
)
SELECT dataset, file_date, count(*) AS n_candidates,
       count(*) FILTER (last_line_id IS NULL) AS n_no_state,
       count(*) FILTER (n_legs = 0) AS n_no_distance, count(*) FILTER (n_orders = 0) AS n_no_order,
       count(*) FILTER (n_rosters = 0) AS n_no_courier,
       count(*) FILTER (fan_out > 1) AS n_multiplied, sum(fan_out)::BIGINT AS n_feature_rows
FROM fanned
GROUP BY ALL
