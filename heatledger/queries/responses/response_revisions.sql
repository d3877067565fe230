WITH readings AS {{ hourly_local_readings }}, pairs AS (
    SELECT *, lag(response_id) OVER (PARTITION BY station_id, request_date ORDER BY response_id)
        AS previous_response_id
    FROM (SELECT DISTINCT response_id, station_id, request_date FROM readings)
    QUALIFY previous_response_id IS NOT NULL
)
SELECT p.response_id, p.previous_response_id, p.station_id, p.request_date, r.element, r.date_value, r.time_value,
    max(r.value) FILTER (r.response_id = p.previous_response_id) AS old_value,
    max(r.value) FILTER (r.response_id = p.response_id) AS new_value
FROM pairs p
JOIN readings r ON r.station_id = p.station_id AND r.request_date = p.request_date
    AND r.response_id IN (p.response_id, p.previous_response_id)
GROUP BY ALL
HAVING old_value IS DISTINCT FROM new_value
