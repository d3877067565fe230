WITH answered_days AS (
    SELECT m.station_id, m.date_value AS request_date, r.response_id, r.status,
        r.response_id IS NOT NULL AND r.status IS DISTINCT FROM 200 AS failed
    FROM {{ missing_days }} m
    LEFT JOIN weather_responses r ON r.station_id = m.station_id AND r.request_date = m.date_value
    QUALIFY row_number() OVER (PARTITION BY m.station_id, m.date_value ORDER BY r.response_id DESC) = 1
)
SELECT station_id, request_date, response_id, status,
    CASE
        WHEN response_id IS NULL THEN 'unanswered'
        WHEN bool_or(failed) OVER earlier THEN 'cut_off'
        WHEN failed THEN 'failed'
        ELSE 'accepted'
    END AS outcome
FROM answered_days
WINDOW earlier AS (PARTITION BY station_id ORDER BY request_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
