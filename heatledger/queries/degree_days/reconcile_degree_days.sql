WITH expected AS {{ rebuild_degree_days }}, stored AS (
    SELECT point_id, date_value, numeric_value
    FROM trend_readings JOIN points USING (site_id, point_id)
    WHERE time_value = '00:00:00' AND point_id IN (SELECT point_id FROM expected)
)
SELECT point_id, date_value,
    CASE
        WHEN s.point_id IS NULL THEN 'missing'
        WHEN e.point_id IS NULL THEN 'unsupported'
        WHEN (e.degree_days IS NULL) != (s.numeric_value IS NULL)
            OR round(abs(e.degree_days - s.numeric_value), 6) > 1 THEN 'differs'
    END AS finding,
    e.degree_days AS expected_value, s.numeric_value AS stored_value
FROM expected e
FULL JOIN stored s USING (point_id, date_value)
WHERE finding IS NOT NULL
