SELECT p.point_id, min(m.number) AS base, count(m.point_id) AS entries, count(DISTINCT m.number) AS distinct_bases
FROM (SELECT DISTINCT point_id FROM degree_day_points) p
LEFT JOIN (
    SELECT point_id, try_cast(regexp_extract(metadata_value, '-?[0-9]+(\.[0-9]+)?') AS DOUBLE) AS number
    FROM point_metadata WHERE metadata_code = 624
) m ON m.point_id = p.point_id
GROUP BY p.point_id
