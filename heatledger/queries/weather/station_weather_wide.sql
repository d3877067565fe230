SELECT *
FROM (
    SELECT station_id, date_value, time_value, element, numeric_value
    FROM {{ station_elements }} JOIN trend_readings USING (point_id)
    WHERE site_id = 140
)
PIVOT (max(numeric_value) FOR element IN (
    'temp', 'feelslike', 'humidity', 'dew', 'precip', 'precipprob', 'windspeed', 'winddir', 'pressure',
    'visibility', 'cloudcover', 'uvindex'
))
