SELECT response_id, station_id, request_date, timezone, count(*)::INT AS records,
    (count(*) - count(DISTINCT local_time))::INT AS dropped,
    (count(*) FILTER (local_time::DATE != request_date))::INT AS spilled,
    ((arg_max(epoch(local_time) - epoch, epoch) - arg_min(epoch(local_time) - epoch, epoch)) / 60)::INT
        AS shift_minutes
FROM (SELECT *, timezone(timezone, to_timestamp(epoch)) AS local_time FROM {{ hourly_entries }})
WHERE epoch IS NOT NULL
GROUP BY ALL
HAVING records != 24 OR dropped != 0 OR spilled != 0 OR shift_minutes != 0
