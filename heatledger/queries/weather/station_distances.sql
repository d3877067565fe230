-- The haversine distance from each station to every other enabled one within half a degree of latitude.
WITH located AS (
    SELECT * FROM weather_stations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT a.station_id, a.enabled, b.station_id AS neighbour_id,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
    ))) AS distance_km
FROM located a
JOIN located b ON b.latitude BETWEEN a.latitude - 0.5 AND a.latitude + 0.5
WHERE b.enabled = 1 AND b.station_id != a.station_id
