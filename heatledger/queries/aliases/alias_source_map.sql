SELECT p.point_id, p.source_point_id, p.building_id, p.site_id,
    count(*) OVER rivals AS sources, p.source_point_id = max(p.source_point_id) OVER rivals AS wins,
    count(s.point_id) - count(t.point_id) AS new_days,
    count(*) FILTER (t.new_records < s.new_records) AS stale_days
FROM {{ alias_pairs }} p
LEFT JOIN point_daily s ON s.point_id = p.source_point_id
LEFT JOIN point_daily t ON t.point_id = p.point_id AND t.date_value = s.date_value
GROUP BY p.point_id, p.source_point_id, p.building_id, p.site_id
WINDOW rivals AS (PARTITION BY p.point_id)
