WITH present AS (
    SELECT DISTINCT station_id, date_value
    FROM weather_stations JOIN trend_readings USING (point_id)
    WHERE enabled = 1 AND site_id = 140 AND date_value BETWEEN DATE '2023-10-15' AND DATE '2024-04-13'
), slots AS (
    SELECT DISTINCT station_id, date_value, element, left(time_value, 2)
    FROM {{ station_elements }} JOIN trend_readings USING (point_id)
    WHERE site_id = 140 AND numeric_value IS NOT NULL
)
SELECT station_id, date_value, count(element)::INT AS filled_slots,
    count(DISTINCT element)::INT AS elements_present, (count(*) FILTER (element = 'temp'))::INT AS temp_hours
FROM present
LEFT JOIN slots USING (station_id, date_value)
GROUP BY ALL
HAVING filled_slots < 288
