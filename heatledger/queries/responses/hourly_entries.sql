-- The hourly entries of usable responses, still as JSON.
SELECT *, CASE WHEN json_type(entry, '$.datetimeEpoch') IN ('BIGINT', 'UBIGINT')
    THEN try_cast(json_extract_string(entry, '$.datetimeEpoch') AS BIGINT) END AS epoch
FROM (
    SELECT response_id, station_id, request_date, fetched_at, timezone,
        unnest(json_extract(hours, '$[*]')) AS entry,
        unnest(range(json_array_length(hours)::BIGINT))::INT AS position
    FROM {{ checked_responses }}
    WHERE problem IS NULL
)
