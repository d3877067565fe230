-- The trend table with the rows of `written`, which the including statement defines.
SELECT site_id, point_id, date_value, time_value, rd_value, numeric_value FROM written
UNION ALL
SELECT * FROM trend_readings ANTI JOIN written USING (site_id, point_id, date_value, time_value)
