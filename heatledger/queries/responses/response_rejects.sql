SELECT response_id, -1 AS position, '' AS element, station_id, request_date, problem AS reason
FROM {{ checked_responses }} WHERE problem IS NOT NULL
UNION ALL
SELECT response_id, position, '', station_id, request_date, 'no_epoch'
FROM {{ hourly_entries }} WHERE epoch IS NULL
UNION ALL
SELECT response_id, position, element, station_id, request_date, 'no_value'
FROM {{ hourly_values }} WHERE epoch IS NOT NULL AND value IS NULL
