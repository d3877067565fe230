SELECT response_id, station_id, request_date, element, local_time::DATE AS date_value,
    strftime(local_time, '%H:%M:%S') AS time_value, value
FROM {{ hourly_values }}
WHERE epoch IS NOT NULL
QUALIFY position = min(position) OVER (PARTITION BY response_id, local_time) AND value IS NOT NULL
