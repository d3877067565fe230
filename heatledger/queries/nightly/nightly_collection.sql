WITH options AS (SELECT false AS keep_markers)
SELECT stage, site_id, CASE WHEN point_id < 1::BIGINT << 61 THEN point_id END AS point_id, point_name, building_id,
    date_value, time_value, rd_value, numeric_value
FROM {{ nightly_writes }}
