WITH fresh AS (
    SELECT p.site_id, p.point_id, s.date_value, '00:00:00' AS time_value,
        p.direction * (avg(r.numeric_value) - p.base) AS excess
    FROM {{ stale_degree_days }} s
    JOIN {{ degree_day_pairs }} p ON p.point_id = s.point_id AND p.station_id = s.station_id
    LEFT JOIN trend_readings r
        ON r.site_id = 140 AND r.point_id = p.source_point_id AND r.date_value = s.date_value
    WHERE p.site_id IS NOT NULL
    GROUP BY p.site_id, p.point_id, s.date_value, p.direction, p.base
)
SELECT site_id, point_id, date_value, time_value, r.rd_value,
    CASE WHEN excess <= 0 THEN 0 ELSE excess END AS numeric_value,
    if(r.point_id IS NULL, 'insert', 'update') AS action
FROM fresh
LEFT JOIN trend_readings r USING (site_id, point_id, date_value, time_value)
