WITH collected AS (
    SELECT e.point_name, e.point_id, h.date_value, h.time_value, h.value
    FROM {{ hourly_local_readings }} h
    JOIN {{ missing_day_outcomes }} o ON o.response_id = h.response_id AND o.outcome = 'accepted'
    JOIN {{ station_elements }} e ON e.station_id = h.station_id AND e.element = h.element
    QUALIFY row_number() OVER (
        PARTITION BY e.point_name, h.date_value, h.time_value ORDER BY h.station_id DESC, h.request_date DESC
    ) = 1
)
SELECT c.point_name, c.date_value, c.time_value,
    CASE WHEN c.value::VARCHAR NOT LIKE '%e%' THEN c.value::VARCHAR
        ELSE regexp_replace(c.value::VARCHAR::DECIMAL(38, 20)::VARCHAR, '(\.\d+?)0*$', '\1') END AS rd_value,
    c.value AS numeric_value,
    if(r.point_id IS NULL, 'insert', 'update') AS action
FROM collected c
LEFT JOIN trend_readings r
    ON r.site_id = 140 AND r.point_id = c.point_id AND r.date_value = c.date_value AND r.time_value = c.time_value
