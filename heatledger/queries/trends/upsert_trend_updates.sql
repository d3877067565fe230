SELECT site_id, point_id, date_value, time_value, u.rd_value, u.numeric_value,
    if(r.point_id IS NULL, 'insert', 'update') AS action, r.numeric_value AS old_value
FROM {{ newest_updates }} u
LEFT JOIN trend_readings r USING (site_id, point_id, date_value, time_value)
