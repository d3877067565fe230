WITH fit_days AS (SELECT building_id AS fit, * FROM {{ building_energy_days }})
SELECT fit AS building_id, days, intercept, heating_slope, cooling_slope, rmse, r_squared
FROM {{ least_squares }}
