SELECT station_id, date_value, min(temp) AS temp_min, max(temp) AS temp_max, avg(temp) AS temp_mean,
    sum(precip) AS precip_total, avg(humidity) AS humidity_mean,
    avg(windspeed * sin(radians(winddir))) AS wind_east, avg(windspeed * cos(radians(winddir))) AS wind_north
FROM {{ station_weather_wide }}
GROUP BY ALL
