WITH spans AS (
    SELECT *, least(lead(local_time) OVER in_order, local_time + INTERVAL 6 HOURS) AS held_until,
        (date_value + 1)::TIMESTAMP AS midnight
    FROM {{ station_temperatures }}
    WINDOW in_order AS (PARTITION BY station_id ORDER BY local_time)
), pieces AS (
    SELECT station_id, date_value, temp, date_diff('second', local_time, least(held_until, midnight)) AS held
    FROM spans
    UNION ALL
    SELECT station_id, date_value + 1, temp, date_diff('second', midnight, held_until)
    FROM spans WHERE held_until > midnight
)
SELECT station_id, date_value, sum(held)::BIGINT AS covered_seconds,
    sum(held * greatest(0, 65 - temp)) / sum(held) AS hdd, sum(held * greatest(0, temp - 65)) / sum(held) AS cdd
FROM pieces
GROUP BY ALL
