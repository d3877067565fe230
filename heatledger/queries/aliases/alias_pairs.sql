-- The existing alias points with their sources.
SELECT DISTINCT t.point_id, s.source_point_id, building_id, s.site_id
FROM {{ building_sources }} s
JOIN points t USING (building_id, point_class)
WHERE t.point_type = 7 AND t.hidden = 0
