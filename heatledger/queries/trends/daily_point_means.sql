SELECT site_id, point_id, date_value, count(*) AS readings, count(numeric_value) AS valued,
    avg(numeric_value) AS mean_value, min(numeric_value) AS min_value, max(numeric_value) AS max_value,
    arg_max(numeric_value, time_value) FILTER (numeric_value IS NOT NULL) AS last_value
FROM trend_readings
GROUP BY ALL
