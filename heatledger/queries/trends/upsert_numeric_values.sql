SELECT site_id, point_id, date_value, time_value, r.rd_value, m.numeric_value,
    CASE WHEN NOT m.updated THEN 'kept' WHEN r.point_id IS NULL THEN 'insert' ELSE 'update' END AS action
FROM {{ updated_readings }} m
LEFT JOIN trend_readings r USING (site_id, point_id, date_value, time_value)
QUALIFY bool_or(m.updated) OVER (PARTITION BY site_id, point_id, date_value)
