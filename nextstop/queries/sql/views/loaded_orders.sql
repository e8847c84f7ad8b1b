SELECT file_path, line_no, file_date,
       try_cast(field['tracking_id'] AS BIGINT) AS tracking_id,
       field['weather_grade'] AS weather_grade, field['aoi_id'] AS aoi_id,
       field['shop_id'] AS shop_id,
       try_cast(field['promise_deliver_time'] AS BIGINT) AS promise_deliver_time,
       try_cast(field['estimate_pick_time'] AS BIGINT) AS estimate_pick_time,
       field['order_note'] AS order_note
FROM checked_lines
WHERE entity = 'order' AND verdict = 'good'
