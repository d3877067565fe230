SELECT *, bool_or(failed_date IS NOT NULL) OVER () AS run_failed
FROM (
    SELECT station_id, count(outcome) AS missing,
        count(*) FILTER (outcome = 'accepted') AS accepted,
        count(*) FILTER (outcome IN ('accepted', 'failed')) AS calls,
        max(request_date) FILTER (outcome = 'failed') AS failed_date,
        max(status) FILTER (outcome = 'failed') AS failed_status
    FROM weather_stations
    LEFT JOIN {{ missing_day_outcomes }} o USING (station_id)
    WHERE enabled = 1
    GROUP BY station_id
)
