-- Each response once, with its first day's hours and what, if anything, makes it unusable.
WITH documents AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM weather_responses
), parts AS (
    SELECT *, json_extract_string(document, '$.timezone') AS timezone,
        json_extract(document, '$.days[0].hours') AS hours
    FROM documents
)
SELECT response_id, station_id, request_date, fetched_at, timezone, hours,
    CASE
        WHEN status IS DISTINCT FROM 200 THEN 'failed_call'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN coalesce(json_array_length(hours), 0) = 0 THEN 'no_hours'
        WHEN timezone IS NULL OR timezone NOT IN (SELECT name FROM pg_timezone_names()) THEN 'bad_timezone'
    END AS problem
FROM parts
