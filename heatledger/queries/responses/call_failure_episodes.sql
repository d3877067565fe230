SELECT station_id, min(response_id) AS first_response_id, count(*) AS calls,
    count(DISTINCT request_date) AS days, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
    last(next_fetched_at ORDER BY response_id) AS recovered_at
FROM (
    SELECT *, count(*) FILTER (status = 200) OVER in_order AS successes,
        lead(fetched_at) OVER in_order AS next_fetched_at
    FROM (SELECT DISTINCT * EXCLUDE (body) FROM weather_responses)
    WINDOW in_order AS (PARTITION BY station_id ORDER BY response_id)
)
WHERE status IS DISTINCT FROM 200
GROUP BY station_id, successes
