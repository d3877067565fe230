WITH gaps AS (
    SELECT station_id, local_time AS opens, temp, lead(local_time) OVER in_order AS closes,
        lead(temp) OVER in_order AS next_temp
    FROM {{ station_temperatures }}
    WINDOW in_order AS (PARTITION BY station_id ORDER BY local_time)
), hours AS (
    SELECT *, date_diff('second', opens, closes) AS gap_seconds,
        unnest(range(date_trunc('hour', opens) + INTERVAL 1 HOUR, closes, INTERVAL 1 HOUR)) AS local_time
    FROM gaps
    WHERE closes <= opens + INTERVAL 6 HOURS
)
SELECT station_id, local_time,
    temp + (next_temp - temp) * date_diff('second', opens, local_time) / gap_seconds AS temp, gap_seconds
FROM hours
