-- Every station that has a link, with the existing point, if any, of each element.
SELECT s.station_id, s.enabled, e.element, e.point_class, s.link || '-' || e.element AS point_name,
    (SELECT min(p.point_id) FROM points p
     WHERE p.site_id = 140 AND p.point_name = s.link || '-' || e.element) AS point_id
FROM weather_stations s
JOIN {{ elements }} e ON s.link IS NOT NULL
