-- The rows of hourly_load_model without its predictions.
WITH hours AS (
    SELECT point_id, date_trunc('hour', date_value + time_value::TIME) AS hour_start, avg(temp) AS temp,
        sum(energy) AS actual_energy
    FROM {{ meter_readings_with_temperature }} m
    WHERE energy IS NOT NULL AND m.temp BETWEEN -80 AND 140
    GROUP BY point_id, date_value, hour_start
    QUALIFY count(*) OVER (PARTITION BY point_id, date_value) >= 20
)
SELECT *
FROM hours
JOIN (
    SELECT point_id, avg(actual_energy) AS baseline_energy
    FROM hours WHERE hour_start < DATE '2024-04-01' GROUP BY point_id HAVING count(*) >= 168
) USING (point_id)
WHERE hour_start >= DATE '2024-04-01'
