SELECT p.point_id, r.date_value, count(r.numeric_value) AS readings, avg(r.numeric_value) AS mean_temp,
    CASE WHEN mean_temp - p.base IS NOT NULL THEN greatest(0, p.direction * (mean_temp - p.base)) END AS degree_days
FROM {{ degree_day_pairs }} p
JOIN {{ updated_readings }} r ON r.site_id = 140 AND r.point_id = p.source_point_id
GROUP BY p.point_id, r.date_value, p.base, p.direction
HAVING bool_or(r.updated)
