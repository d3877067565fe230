-- Known degree-day points with their enabled stations. The direction is 1 for cooling and -1 for heating.
SELECT DISTINCT d.point_id, d.station_id, s.point_id AS source_point_id, p.site_id, b.base,
    CASE WHEN p.point_class = 622 THEN 1 ELSE -1 END AS direction
FROM degree_day_points d
JOIN weather_stations s ON s.station_id = d.station_id AND s.enabled = 1
JOIN points p ON p.point_id = d.point_id
JOIN {{ base_temperatures }} b ON b.point_id = d.point_id
