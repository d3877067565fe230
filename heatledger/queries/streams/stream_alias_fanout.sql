SELECT p.site_id, p.point_id, u.date_value, u.time_value, u.numeric_value, p.source_point_id, u.update_id
FROM {{ alias_pairs }} p
JOIN {{ valid_updates }} u ON u.site_id = 140 AND u.point_id = p.source_point_id
WHERE p.site_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY p.point_id, u.date_value, u.time_value ORDER BY p.source_point_id DESC, u.update_id DESC
) = 1
