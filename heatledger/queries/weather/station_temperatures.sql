-- The values of each station's reference point at the weather site.
SELECT station_id, date_value, date_value + time_value::TIME AS local_time, numeric_value AS temp
FROM weather_stations JOIN trend_readings USING (point_id)
WHERE site_id = 140 AND numeric_value IS NOT NULL
