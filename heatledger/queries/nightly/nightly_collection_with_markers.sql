WITH options AS (SELECT true AS keep_markers), all_writes AS {{ nightly_writes }}
SELECT CASE WHEN point_id < 1::BIGINT << 61 THEN point_id END AS point_id, point_name, building_id, date_value,
    count(*) AS readings, avg(numeric_value) AS mean_value
FROM (SELECT DISTINCT point_id, point_name, building_id, date_value FROM all_writes) marked
JOIN (WITH written AS (FROM all_writes) FROM {{ readings_after }}) USING (point_id, date_value)
GROUP BY marked.point_id, point_name, building_id, date_value
