SELECT station_id, element, date_value, time_value, arg_max(value, response_id) AS value,
    max(response_id) AS response_id
FROM {{ hourly_local_readings }}
GROUP BY station_id, element, date_value, time_value
