SELECT p.point_id, r.date_value, count(*) AS readings, avg(r.numeric_value) AS mean_temp, p.base,
    CASE WHEN p.base IS NOT NULL THEN greatest(0, p.direction * (mean_temp - p.base)) END AS degree_days
FROM {{ degree_day_pairs }} p
JOIN trend_readings r ON r.site_id = 140 AND r.point_id = p.source_point_id AND r.numeric_value IS NOT NULL
GROUP BY p.point_id, r.date_value, p.base, p.direction
