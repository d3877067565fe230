SELECT window_start, count(*) AS calls, count(*) FILTER (status IS DISTINCT FROM 200) AS failures,
    count(*) FILTER (status = 429) AS throttled, failures / calls AS failure_share
FROM (
    SELECT DISTINCT response_id, status,
        time_bucket(INTERVAL 5 MINUTES, fetched_at) - unnest([INTERVAL 0 MINUTES, INTERVAL 5 MINUTES]) AS window_start
    FROM weather_responses
)
GROUP BY window_start
