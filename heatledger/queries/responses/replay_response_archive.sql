WITH newest AS (
    SELECT 140 AS site_id, e.point_id, h.date_value, h.time_value, arg_max(h.value, h.response_id) AS new_value,
        max(h.response_id) AS response_id
    FROM {{ hourly_local_readings }} h
    JOIN {{ station_elements }} e USING (station_id, element)
    WHERE e.point_id IS NOT NULL
    GROUP BY ALL
)
SELECT point_id, date_value, time_value, if(r.site_id IS NULL, 'insert', 'revise') AS change,
    r.numeric_value AS old_value, new_value, response_id
FROM newest
LEFT JOIN trend_readings r USING (site_id, point_id, date_value, time_value)
WHERE r.numeric_value IS DISTINCT FROM new_value
