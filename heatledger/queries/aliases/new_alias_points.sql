-- The alias points to be created, without ids.
SELECT building_id, station_id, source_point_id, site_id,
    building_name || ' ' || substr(source_name, 6) AS point_name, point_class, 7 AS point_type, 0 AS hidden
FROM {{ building_sources }} s
ANTI JOIN (SELECT * FROM points WHERE hidden = 0) p USING (building_id, point_class)
