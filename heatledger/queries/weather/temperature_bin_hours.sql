SELECT station_id, year, bin_low, count(*) AS hours,
    sum(count(*)) OVER (PARTITION BY station_id, year ORDER BY bin_low)
        / sum(count(*)) OVER (PARTITION BY station_id, year) AS share_at_or_below
FROM (
    SELECT station_id, year(date_value)::INT AS year, (floor(temp / 5) * 5)::BIGINT AS bin_low
    FROM {{ station_temperatures }}
    QUALIFY local_time = min(local_time) OVER (PARTITION BY station_id, date_trunc('hour', local_time))
)
GROUP BY station_id, year, bin_low
