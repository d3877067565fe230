-- The readings copied into alias points. New points have ids from 2**62 on here.
WITH targets AS (
    SELECT point_id, point_name, building_id, point_class, false AS is_new
    FROM points WHERE point_type = 7 AND hidden = 0
    UNION ALL
    SELECT (1::BIGINT << 62) + row_number() OVER (ORDER BY building_id, station_id, source_point_id),
        point_name, building_id, point_class, true
    FROM {{ new_alias_points }}
), copies AS (
    SELECT s.site_id, t.point_id, t.is_new, t.point_name, t.building_id, s.source_point_id,
        r.date_value, r.time_value, r.numeric_value
    FROM {{ building_sources }} s
    JOIN targets t ON t.building_id = s.building_id AND t.point_class = s.point_class
    JOIN point_daily listed ON listed.point_id = s.source_point_id
    JOIN trend_readings r ON r.site_id = 140 AND r.point_id = s.source_point_id AND r.date_value = listed.date_value
    LEFT JOIN point_daily copied ON copied.point_id = t.point_id AND copied.date_value = listed.date_value
    WHERE s.site_id IS NOT NULL AND (copied.point_id IS NULL OR copied.new_records < listed.new_records)
    QUALIFY row_number() OVER (
        PARTITION BY t.point_id, r.date_value, r.time_value ORDER BY s.source_point_id DESC
    ) = 1
)
SELECT c.*, r.rd_value, if(r.point_id IS NULL, 'insert', 'update') AS action
FROM copies c
LEFT JOIN trend_readings r USING (site_id, point_id, date_value, time_value)
