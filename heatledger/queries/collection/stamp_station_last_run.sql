SELECT station_id, if(stamped, TIMESTAMP '2024-04-15 00:00:00', last_run) AS last_run, stamped
FROM (
    SELECT *, station_id IN (SELECT station_id FROM {{ missing_days }}) AS stamped FROM weather_stations
)
