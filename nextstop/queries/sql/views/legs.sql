-- The shortest measurement of each leg.
SELECT * EXCLUDE (leg_distance), min(leg_distance) AS leg_distance
FROM leg_rows
GROUP BY ALL
