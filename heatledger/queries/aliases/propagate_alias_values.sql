SELECT site_id, building_id, CASE WHEN NOT is_new THEN point_id END AS point_id, source_point_id,
    date_value, time_value, rd_value, numeric_value, action
FROM {{ alias_writes }}
