WITH candidates AS (
    SELECT building_id, station_id, true AS assigned FROM {{ building_stations }}
    UNION ALL
    SELECT building_id, neighbour_id, false FROM {{ building_stations }} JOIN {{ nearest_stations }} USING (station_id)
), fit_days AS (
    SELECT {'building_id': building_id, 'station_id': station_id, 'assigned': assigned} AS fit, *
    FROM candidates
    JOIN {{ daily_energy }} USING (building_id)
    JOIN {{ station_days }} USING (station_id, date_value)
)
SELECT fit.building_id, fit.station_id, fit.assigned, days, r_squared,
    (row_number() OVER (
        PARTITION BY fit.building_id ORDER BY round(r_squared, 6) DESC, fit.assigned DESC, fit.station_id
    ))::INT AS fit_rank
FROM {{ least_squares }}
WHERE r_squared IS NOT NULL
