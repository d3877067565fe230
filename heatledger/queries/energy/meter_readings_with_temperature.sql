WITH metered AS (
    SELECT r.site_id, point_id, date_value, time_value, building_id, numeric_value AS energy, station_id,
        date_value + time_value::TIME AS read_at
    FROM trend_readings r
    JOIN points USING (point_id)
    LEFT JOIN {{ building_stations }} USING (building_id)
    WHERE point_class = 40
), spans AS (
    SELECT station_id, local_time, temp, unnest([date_value, date_value + 1]) AS date_value,
        lead(local_time, 1, 'infinity') OVER (PARTITION BY station_id ORDER BY local_time) AS replaced_at
    FROM {{ station_temperatures }}
)
SELECT m.* EXCLUDE (read_at), t.local_time AS temp_time, t.temp
FROM metered m
LEFT JOIN spans t ON t.station_id = m.station_id AND t.date_value = m.date_value
    AND m.read_at BETWEEN t.local_time AND t.local_time + INTERVAL 6 HOURS AND m.read_at < t.replaced_at
