SELECT m.station_id, m.date_value, count(t.mean_temp)::INT AS neighbours,
    weighted_avg(t.mean_temp, 1 / greatest(1, n.distance_km) ** 2) AS estimated_temp
FROM {{ missing_days }} m
LEFT JOIN {{ nearest_stations }} n ON n.station_id = m.station_id
LEFT JOIN (
    SELECT station_id, date_value, avg(temp) AS mean_temp FROM {{ station_temperatures }} GROUP BY ALL
) t ON t.station_id = n.neighbour_id AND t.date_value = m.date_value
GROUP BY m.station_id, m.date_value
