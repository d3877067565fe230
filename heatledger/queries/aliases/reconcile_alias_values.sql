WITH pairs AS (
    SELECT * FROM {{ alias_pairs }} WHERE site_id IS NOT NULL
), expected AS (
    SELECT p.point_id, r.date_value, r.time_value, r.numeric_value
    FROM pairs p
    JOIN trend_readings r ON r.site_id = 140 AND r.point_id = p.source_point_id
    QUALIFY r.point_id = max(r.point_id) OVER (PARTITION BY p.point_id, r.date_value, r.time_value)
), stored AS (
    SELECT * FROM trend_readings SEMI JOIN pairs USING (site_id, point_id)
)
SELECT point_id, date_value, count(*) - count(s.point_id) AS missing, count(*) - count(e.point_id) AS extra,
    count(*) FILTER (e.point_id = s.point_id AND e.numeric_value IS DISTINCT FROM s.numeric_value) AS different,
    count(*) FILTER (e.point_id = s.point_id AND e.numeric_value IS NOT DISTINCT FROM s.numeric_value) AS matching
FROM expected e
FULL JOIN stored s USING (point_id, date_value, time_value)
GROUP BY ALL
HAVING missing + extra + different > 0
