SELECT DISTINCT r.station_id, r.request_date, r.status, length(r.body) AS body_length
FROM {{ missing_day_outcomes }} o
JOIN weather_responses r USING (response_id)
WHERE o.outcome IN ('accepted', 'failed')
