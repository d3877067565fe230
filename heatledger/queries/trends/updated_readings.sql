-- The whole trend table with all updates merged in.
SELECT site_id, point_id, date_value, time_value,
    if(u.update_id IS NULL, r.rd_value, u.rd_value) AS rd_value,
    if(u.update_id IS NULL, r.numeric_value, u.numeric_value) AS numeric_value,
    u.update_id IS NOT NULL AS updated
FROM trend_readings r
FULL JOIN {{ newest_updates }} u USING (site_id, point_id, date_value, time_value)
