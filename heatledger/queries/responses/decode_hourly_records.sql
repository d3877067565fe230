SELECT *
FROM (
    SELECT response_id, position, station_id, request_date, timezone, epoch, element, value
    FROM {{ hourly_values }}
)
PIVOT (max(value) FOR element IN (
    'temp', 'feelslike', 'humidity', 'dew', 'precip', 'precipprob', 'windspeed', 'winddir', 'pressure',
    'visibility', 'cloudcover', 'uvindex'
))
