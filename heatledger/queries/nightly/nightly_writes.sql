-- The readings that the night writes, as finally stored. New points have ids from 2**61 on here.
-- Each stage is its own statement, run over tables that are shadowed by the earlier stages' results.
WITH all_points AS (
    SELECT * FROM points
    UNION ALL
    SELECT (1::BIGINT << 61) + row_number() OVER (ORDER BY point_name), 140, point_name, point_class, NULL, NULL, 0
    FROM (
        SELECT DISTINCT point_name, point_class FROM {{ station_elements }} WHERE enabled = 1 AND point_id IS NULL
    )
), after_collect AS (
    SELECT 'collect' AS stage, site_id, point_id, date_value, time_value, rd_value, numeric_value
    FROM {{ collect_station_weather }}
    JOIN (
        SELECT site_id, point_name, min(point_id) AS point_id FROM all_points WHERE site_id = 140 GROUP BY ALL
    ) USING (point_name)
), degree_days AS (
    WITH written AS (FROM after_collect), readings AS {{ readings_after }}, markers AS {{ markers_after }}
    FROM (
        WITH points AS (FROM all_points), trend_readings AS (FROM readings), point_daily AS (FROM markers)
        SELECT 'degree_days' AS stage, * EXCLUDE (action) FROM {{ refresh_degree_days }}
    )
), after_degree_days AS (
    FROM degree_days
    UNION ALL
    FROM after_collect ANTI JOIN degree_days USING (site_id, point_id, date_value, time_value)
), alias_values AS (
    WITH written AS (FROM after_degree_days), readings AS {{ readings_after }}, markers AS {{ markers_after }}
    FROM (
        WITH points AS (FROM all_points), trend_readings AS (FROM readings), point_daily AS (FROM markers)
        SELECT 'alias' AS stage, site_id, point_id, date_value, time_value, rd_value, numeric_value,
            point_name, building_id
        FROM {{ alias_writes }}
    )
)
FROM alias_values
UNION ALL
SELECT w.*, p.point_name, p.building_id
FROM after_degree_days w
ANTI JOIN alias_values USING (site_id, point_id, date_value, time_value)
JOIN all_points p ON p.point_id = w.point_id
