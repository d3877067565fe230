SELECT station_id, min(date_value) AS first_date, max(date_value) AS last_date, count(*)::INT AS days,
    max(date_value) = DATE '2024-04-13' AS ongoing
FROM (
    SELECT *, date_value - (row_number() OVER (PARTITION BY station_id ORDER BY date_value))::INT AS anchor
    FROM {{ missing_days }}
)
GROUP BY station_id, anchor
