WITH expected AS (
    SELECT p.site_id, p.point_id, r.date_value, r.time_value, r.numeric_value
    FROM {{ alias_pairs }} p
    JOIN trend_readings r ON r.site_id = 140 AND r.point_id = p.source_point_id
    WHERE p.site_id IS NOT NULL
    QUALIFY r.point_id = max(r.point_id) OVER (PARTITION BY p.point_id, r.date_value, r.time_value)
)
SELECT site_id, point_id, date_value, time_value, s.rd_value, e.numeric_value,
    if(s.point_id IS NULL, 'insert', 'update') AS action, s.numeric_value AS old_value
FROM expected e
LEFT JOIN trend_readings s USING (site_id, point_id, date_value, time_value)
WHERE s.point_id IS NULL OR s.numeric_value IS DISTINCT FROM e.numeric_value
