SELECT p.point_id, p.station_id, s.date_value, s.new_records AS source_marker, t.new_records AS target_marker
FROM {{ degree_day_pairs }} p
JOIN point_daily s ON s.point_id = p.source_point_id
LEFT JOIN point_daily t ON t.point_id = p.point_id AND t.date_value = s.date_value
WHERE t.new_records IS NULL OR t.new_records < s.new_records
