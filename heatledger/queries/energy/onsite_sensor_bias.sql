WITH sensor_hours AS (
    SELECT point_id, building_id, date_trunc('hour', date_value + time_value::TIME) AS hour_start,
        avg(numeric_value) AS sensed
    FROM trend_readings JOIN points USING (point_id)
    WHERE point_class = 13 AND point_type IS DISTINCT FROM 7 AND numeric_value IS NOT NULL
    GROUP BY ALL
), station_hours AS (
    SELECT station_id, date_trunc('hour', local_time) AS hour_start, avg(temp) AS reported
    FROM {{ station_temperatures }}
    GROUP BY ALL
)
SELECT point_id, building_id, station_id, count(*) AS hours, avg(sensed - reported) AS bias,
    sqrt(avg((sensed - reported) ** 2)) AS rmse, median(sensed - reported) AS median_difference
FROM sensor_hours
JOIN {{ building_stations }} USING (building_id)
JOIN station_hours USING (station_id, hour_start)
GROUP BY ALL
