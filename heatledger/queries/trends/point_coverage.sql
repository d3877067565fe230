WITH present AS (
    SELECT DISTINCT point_id, date_value FROM trend_readings JOIN points USING (site_id, point_id)
), dates AS {{ window_dates }}, absent AS (
    SELECT point_id, unnest((SELECT list(date_value) FROM dates)) AS date_value FROM points
    EXCEPT
    SELECT * FROM present
), gaps AS (
    SELECT point_id, count(*) AS days
    FROM (
        SELECT *, date_value - (row_number() OVER (PARTITION BY point_id ORDER BY date_value))::INT AS anchor
        FROM absent
    )
    GROUP BY point_id, anchor
)
SELECT point_id, ((SELECT count(*) FROM dates) - coalesce(sum(days), 0))::INT AS present_days,
    coalesce(sum(days), 0)::INT AS absent_days, coalesce(max(days), 0)::INT AS longest_gap,
    max(last_date) AS last_date
FROM points
LEFT JOIN gaps USING (point_id)
LEFT JOIN (SELECT point_id, max(date_value) AS last_date FROM present GROUP BY point_id) USING (point_id)
GROUP BY point_id
