-- The weather points of each building's stations.
SELECT DISTINCT b.building_id, b.building_name, b.site_id, s.station_id, w.point_id AS source_point_id,
    w.point_name AS source_name, w.point_class
FROM station_aliases a
JOIN buildings b USING (building_id)
JOIN weather_stations s USING (station_id)
JOIN points w ON w.site_id = 140 AND left(w.point_name, 4) = s.link
