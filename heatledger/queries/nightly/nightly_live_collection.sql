WITH options AS (SELECT false AS keep_markers), answers AS (
    SELECT m.station_id, m.date_value AS request_date, r.fetched_at,
        if(r.response_id IS NULL, 200, r.status) AS status, if(r.response_id IS NULL, '{}', r.body) AS body
    FROM {{ missing_days }} m
    LEFT JOIN weather_responses r ON r.station_id = m.station_id AND r.request_date = m.date_value
    QUALIFY row_number() OVER (PARTITION BY m.station_id, m.date_value ORDER BY r.response_id DESC) = 1
), asked AS (
    SELECT station_id, count(*) AS missing, min(request_date) FILTER (status IS DISTINCT FROM 200) AS failed_date
    FROM answers GROUP BY ALL
), landed AS (
    SELECT row_number() OVER (ORDER BY station_id, request_date) AS response_id, answers.*
    FROM answers JOIN asked USING (station_id)
    WHERE failed_date IS NULL OR request_date <= failed_date
), called AS (
    WITH weather_responses AS (FROM landed)
    SELECT station_id, count(*) AS calls, count(*) FILTER (problem != 'failed_call') AS unusable
    FROM {{ checked_responses }} GROUP BY ALL
), final_readings AS (
    WITH written AS (WITH weather_responses AS (FROM landed) FROM {{ nightly_writes }}) FROM {{ readings_after }}
), still_missing AS (
    WITH trend_readings AS (FROM final_readings)
    SELECT station_id, count(*) AS missing_after FROM {{ missing_days }} GROUP BY ALL
)
SELECT station_id, coalesce(missing, 0) AS missing, coalesce(calls, 0) AS calls, coalesce(unusable, 0) AS unusable,
    failed_date, coalesce(missing_after, 0) AS missing_after,
    if(asked.missing > 0, TIMESTAMP '2024-04-15 00:00:00', last_run) AS last_run,
    (SELECT count(*) FROM final_readings) AS trend_rows
FROM weather_stations
LEFT JOIN asked USING (station_id)
LEFT JOIN called USING (station_id)
LEFT JOIN still_missing USING (station_id)
WHERE enabled = 1
