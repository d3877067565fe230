WITH RECURSIVE adjacent AS (
    SELECT * FROM {{ station_distances }} WHERE enabled = 1 AND distance_km <= 2
), reached (station_id, member) AS (
    SELECT station_id, station_id FROM weather_stations WHERE enabled = 1
    UNION
    SELECT r.station_id, a.neighbour_id FROM reached r JOIN adjacent a ON a.station_id = r.member
)
SELECT station_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY station_id
