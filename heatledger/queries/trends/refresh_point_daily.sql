SELECT point_id, date_value, d.new_records AS old_marker, greatest(d.new_records, u.received) AS new_records,
    if(d.point_id IS NULL, 'insert', 'update') AS action
FROM (
    SELECT point_id, date_value, floor(epoch(max(received_at)))::BIGINT AS received
    FROM {{ valid_updates }} GROUP BY ALL
) u
LEFT JOIN point_daily d USING (point_id, date_value)
