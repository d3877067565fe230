SELECT r.site_id, point_id, r.date_value, r.time_value, p.kept_point_id, r.numeric_value,
    if(point_id = min(point_id) OVER slot, 'moved', 'dropped') AS action
FROM trend_readings r
JOIN (
    SELECT point_id, min(point_id) OVER (PARTITION BY point_name) AS kept_point_id
    FROM points WHERE site_id = 140 AND point_name IS NOT NULL
) p USING (point_id)
WINDOW slot AS (PARTITION BY p.kept_point_id, r.site_id, r.date_value, r.time_value)
QUALIFY point_id != p.kept_point_id
