WITH checked AS (
    SELECT point_id, date_value, time_value, point_class, numeric_value, date_value + time_value::TIME AS local_time,
        CASE
            WHEN point_class IN (13, 182, 10145) THEN numeric_value BETWEEN -80 AND 140
            WHEN point_class IN (97, 696, 10144) THEN numeric_value BETWEEN 0 AND 100
            WHEN point_class = 695 THEN numeric_value BETWEEN 0 AND 360
            WHEN point_class = 692 THEN numeric_value BETWEEN 850 AND 1100
            WHEN point_class IN (694, 10143, 10146, 10147) THEN numeric_value BETWEEN 0 AND 250
        END AS in_range
    FROM trend_readings r JOIN points USING (point_id)
    WHERE r.site_id = 140
), flanked AS (
    SELECT *, round(numeric_value - lag(numeric_value) OVER in_order, 6) AS over_previous,
        round(numeric_value - lead(numeric_value) OVER in_order, 6) AS over_next
    FROM checked
    WHERE in_range AND point_class = 13
    WINDOW in_order AS (PARTITION BY point_id ORDER BY local_time)
    QUALIFY lag(local_time) OVER in_order >= local_time - INTERVAL 6 HOURS
        AND lead(local_time) OVER in_order <= local_time + INTERVAL 6 HOURS
)
SELECT point_id, date_value, time_value, point_class, numeric_value, 'out_of_range' AS finding
FROM checked WHERE NOT in_range
UNION ALL
SELECT point_id, date_value, time_value, point_class, numeric_value, 'spike'
FROM flanked WHERE (over_previous > 15 AND over_next > 15) OR (over_previous < -15 AND over_next < -15)
