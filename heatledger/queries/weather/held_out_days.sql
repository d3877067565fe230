-- The rows of next_day_temperature_forecast without its predictions.
WITH means AS (
    SELECT station_id, date_value, avg(temp) AS mean_temp
    FROM {{ station_temperatures }}
    WHERE temp BETWEEN -80 AND 140
    GROUP BY ALL
    HAVING count(DISTINCT hour(local_time)) >= 4
)
SELECT today.station_id, today.date_value, today.mean_temp AS actual_temp, earlier.mean_temp AS previous_temp
FROM means today
JOIN means earlier ON earlier.station_id = today.station_id AND earlier.date_value = today.date_value - 1
WHERE today.date_value >= DATE '2024-01-01'
