-- Each building's lowest known station.
SELECT building_id, min(station_id) AS station_id
FROM station_aliases JOIN weather_stations USING (station_id)
GROUP BY building_id
