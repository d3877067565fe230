SELECT station_id, m.date_value AS request_date,
    regexp_replace(s.latitude::VARCHAR::DECIMAL(38, 24)::VARCHAR, '(\.\d+?)0*$', '\1') || ',' ||
    regexp_replace(s.longitude::VARCHAR::DECIMAL(38, 24)::VARCHAR, '(\.\d+?)0*$', '\1') || '/' ||
    m.date_value AS path,
    'hours' AS include,
    'precip,precipprob,temp,feelslike,dew,humidity,pressure,windspeed,winddir,cloudcover,uvindex,' ||
    'visibility,datetimeEpoch' AS elements,
    row_number() OVER calls AS call_number,
    (row_number() OVER calls + 999) // 1000 AS run_number
FROM {{ missing_days }} m
JOIN weather_stations s USING (station_id)
WINDOW calls AS (ORDER BY station_id, m.date_value)
