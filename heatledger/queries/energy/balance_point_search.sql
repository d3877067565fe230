WITH fit_days AS (
    SELECT {'building_id': building_id, 'heating_base': heating_base, 'cooling_base': cooling_base} AS fit,
        date_value, energy, greatest(0, heating_base - mean_temp) AS hdd, greatest(0, mean_temp - cooling_base) AS cdd
    FROM (
        SELECT *, unnest(generate_series(greatest(60, heating_base), 80))::INT AS cooling_base
        FROM (SELECT *, unnest(generate_series(50, 70))::INT AS heating_base FROM {{ building_energy_days }})
    )
), best AS (
    SELECT fit.building_id, fit.heating_base, fit.cooling_base, intercept, heating_slope, cooling_slope, rmse
    FROM {{ least_squares }}
    QUALIFY rmse <= (1 + 1e-9) * min(rmse) OVER (PARTITION BY fit.building_id)
)
SELECT * FROM best
QUALIFY row_number() OVER (PARTITION BY building_id ORDER BY heating_base, cooling_base) = 1
