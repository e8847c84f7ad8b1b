SELECT line_id, dataset, target, courier_id,
       dense_rank() OVER (ORDER BY coalesce(action_type, 'nan')) - 1 AS action_type,
       last_time, last_tracking_id,
       dense_rank() OVER (ORDER BY coalesce(last_action_type, 'nan')) - 1 AS last_action_type,
       leg_distance,
       dense_rank() OVER (ORDER BY coalesce(weather_grade, 'nan')) - 1 AS weather_grade,
       dense_rank() OVER (ORDER BY coalesce(aoi_id, 'nan')) - 1 AS aoi_id,
       promise_deliver_time, estimate_pick_time, courier_level, courier_speed
FROM feature_rows
