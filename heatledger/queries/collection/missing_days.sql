SELECT s.station_id, s.point_id, d.date_value
FROM weather_stations s
JOIN {{ window_dates }} d ON s.enabled = 1
WHERE NOT EXISTS (
    SELECT 1 FROM trend_readings r
    WHERE r.site_id = 140 AND r.point_id = s.point_id AND r.date_value = d.date_value
)
