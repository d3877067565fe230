WITH marked AS (
    SELECT r.site_id, point_id, date_value + time_value::TIME AS local_time, numeric_value,
        coalesce(numeric_value != lag(numeric_value) OVER in_order, true) AS opens
    FROM trend_readings r JOIN points USING (point_id)
    WHERE point_class = 13
    WINDOW in_order AS (PARTITION BY r.site_id, point_id ORDER BY date_value, time_value)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY site_id, point_id ORDER BY local_time) AS run FROM marked
)
SELECT site_id, point_id, min(local_time) AS first_time, max(local_time) AS last_time, count(*) AS readings,
    min(numeric_value) AS stuck_value
FROM numbered
GROUP BY site_id, point_id, run
HAVING readings >= 6 AND last_time >= first_time + INTERVAL 3 HOURS
