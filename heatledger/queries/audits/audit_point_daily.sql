SELECT point_id, date_value,
    CASE WHEN d.point_id IS NULL THEN 'unlisted' WHEN r.point_id IS NULL THEN 'no_readings'
        WHEN d.new_records IS NULL THEN 'null_marker' END AS finding,
    coalesce(r.readings, 0) AS readings, d.new_records
FROM point_daily d
FULL JOIN (
    SELECT point_id, date_value, count(*) AS readings FROM trend_readings GROUP BY ALL
) r USING (point_id, date_value)
WHERE finding IS NOT NULL
