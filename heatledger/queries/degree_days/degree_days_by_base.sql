SELECT station_id, date_trunc('month', date_value)::DATE AS month, base::INT AS base, count(*)::INT AS days,
    sum(greatest(0, base - mean_temp)) AS hdd, sum(greatest(0, mean_temp - base)) AS cdd
FROM (
    SELECT station_id, date_value, avg(temp) AS mean_temp, unnest(generate_series(50, 75)) AS base
    FROM {{ station_temperatures }}
    GROUP BY station_id, date_value
)
GROUP BY ALL
