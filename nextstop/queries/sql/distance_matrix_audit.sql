WITH stops AS (
    SELECT DISTINCT dataset, file_date, courier_id, wave_index, tracking_id, action_type
    FROM wave_rows
    WHERE tracking_id IS NOT NULL AND action_type IS NOT NULL
), origins AS (
    SELECT * RENAME (tracking_id AS last_tracking_id, action_type AS last_action_type) FROM stops
), reversed AS (
    SELECT file_date, courier_id, wave_index, tracking_id AS last_tracking_id,
           action_type AS last_action_type, last_tracking_id AS tracking_id,
           last_action_type AS action_type, leg_distance AS way_back
    FROM legs
), pairs AS (
    SELECT *, (tracking_id, action_type) <> (last_tracking_id, last_action_type) AS differ
    FROM stops NATURAL JOIN origins NATURAL LEFT JOIN legs NATURAL LEFT JOIN reversed
)
SELECT dataset, file_date, courier_id, wave_index, count(*) FILTER (NOT differ) AS n_stops,
       count(leg_distance) FILTER (differ) AS n_known,
       count(*) FILTER (differ AND leg_distance IS NULL) AS n_missing,
       count(*) FILTER (differ AND leg_distance > 10 * way_back) AS n_lopsided
FROM (SELECT DISTINCT dataset, file_date, courier_id, wave_index FROM wave_rows)
NATURAL LEFT JOIN pairs
GROUP BY ALL
