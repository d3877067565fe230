SELECT response_id, station_id, request_date, coalesce(h.readings, 0) AS readings,
    coalesce(q.rejects, 0) AS rejects, h.first_time, h.last_time
FROM (SELECT DISTINCT response_id, station_id, request_date FROM weather_responses)
LEFT JOIN (
    SELECT response_id, count(*) AS readings, min(date_value + time_value::TIME) AS first_time,
        max(date_value + time_value::TIME) AS last_time
    FROM {{ hourly_local_readings }} GROUP BY response_id
) h USING (response_id)
LEFT JOIN (
    SELECT response_id, count(*) AS rejects FROM {{ response_rejects }} GROUP BY response_id
) q USING (response_id)
