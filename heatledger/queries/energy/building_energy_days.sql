SELECT building_id, date_value, station_id, energy, mean_temp, hdd, cdd
FROM {{ daily_energy }}
JOIN {{ building_stations }} USING (building_id)
JOIN {{ station_days }} USING (station_id, date_value)
