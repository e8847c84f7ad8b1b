WITH texts AS (
    SELECT dataset,
           unnest(['action_type', 'last_action_type', 'weather_grade', 'aoi_id', 'shop_id']) AS feature,
           coalesce(unnest([action_type, last_action_type, weather_grade, aoi_id, shop_id]),
                    'nan') AS category
    FROM feature_rows
)
SELECT feature, category, row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS code,
       count(*) FILTER (dataset = 'train') AS n_train, count(*) FILTER (dataset = 'test') AS n_test
FROM texts
GROUP BY feature, category
