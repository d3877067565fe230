-- The sum of each known building's meters per day.
SELECT building_id, date_value, sum(numeric_value) AS energy
FROM buildings JOIN points USING (building_id) JOIN trend_readings USING (point_id)
WHERE point_class = 40 AND numeric_value IS NOT NULL
GROUP BY ALL
