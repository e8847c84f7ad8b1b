-- The expected columns of each entity, and which of them are numbers.
SELECT * FROM (VALUES
    ('action',
     ['courier_id', 'wave_index', 'tracking_id', 'courier_wave_start_lng',
      'courier_wave_start_lat', 'action_type', 'expect_time'],
     ['courier_id', 'wave_index', 'tracking_id', 'expect_time'],
     ['courier_wave_start_lng', 'courier_wave_start_lat']),
    ('order',
     ['tracking_id', 'weather_grade', 'aoi_id', 'shop_id', 'promise_deliver_time',
      'estimate_pick_time', 'order_note'],
     ['tracking_id', 'promise_deliver_time', 'estimate_pick_time'],
     []),
    ('distance',
     ['courier_id', 'wave_index', 'tracking_id', 'source_type', 'target_tracking_id',
      'target_type', 'leg_distance'],
     ['courier_id', 'wave_index', 'tracking_id', 'target_tracking_id'],
     ['leg_distance']),
    ('courier',
     ['courier_id', 'courier_level', 'courier_speed'],
     ['courier_id', 'courier_level'],
     ['courier_speed'])
) AS declared(entity, expected, bigints, doubles)
