-- Each station's daily mean of plausible temperatures, with its degree days at base 65.
SELECT station_id, date_value, avg(temp) AS mean_temp,
    greatest(0, 65 - avg(temp)) AS hdd, greatest(0, avg(temp) - 65) AS cdd
FROM {{ station_temperatures }}
WHERE temp BETWEEN -80 AND 140
GROUP BY station_id, date_value
