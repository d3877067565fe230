SELECT 'bad_link' AS finding, station_id AS subject_id, NULL::BIGINT AS readings
FROM weather_stations WHERE link IS NULL OR length(link) != 4
UNION
SELECT 'shared_link', station_id, NULL
FROM weather_stations QUALIFY count(link) OVER (PARTITION BY link) > 1
UNION
SELECT 'no_reference_point', station_id, NULL
FROM weather_stations ANTI JOIN points USING (point_id)
UNION
SELECT 'duplicate_name', point_id, NULL
FROM points WHERE site_id = 140 AND point_name IS NOT NULL
QUALIFY point_id > min(point_id) OVER (PARTITION BY point_name)
UNION
SELECT 'unknown_point', point_id, count(*)
FROM trend_readings ANTI JOIN points USING (point_id) GROUP BY point_id
UNION
SELECT 'wrong_site', point_id, count(*)
FROM trend_readings r JOIN points p USING (point_id) WHERE r.site_id != p.site_id GROUP BY point_id
UNION
SELECT 'broken_dependency', d.point_id, NULL
FROM degree_day_points d LEFT JOIN points p USING (point_id) LEFT JOIN weather_stations s USING (station_id)
WHERE p.point_id IS NULL OR s.station_id IS NULL
UNION
SELECT 'broken_alias', a.building_id, NULL
FROM station_aliases a LEFT JOIN buildings b USING (building_id) LEFT JOIN weather_stations s USING (station_id)
WHERE b.building_id IS NULL OR s.station_id IS NULL
