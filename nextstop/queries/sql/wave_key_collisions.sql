SELECT *, concat_ws(':', file_date, courier_id, wave_index) AS wave_key,
       concat(file_date, courier_id, wave_index) AS legacy_key,
       count(*) OVER (PARTITION BY legacy_key) AS n_sharing
FROM (SELECT file_date, courier_id, wave_index FROM wave_actions
      UNION SELECT file_date, courier_id, wave_index FROM stop_distances)
WHERE courier_id IS NOT NULL AND wave_index IS NOT NULL
