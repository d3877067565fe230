WITH repairs AS (
    SELECT s.station_id, s.point_id AS old_point_id,
        (SELECT min(point_id) FROM points WHERE site_id = 140 AND point_name = s.link || '-temp') AS new_point_id
    FROM weather_stations s
    WHERE s.enabled = 1 AND NOT EXISTS (SELECT 1 FROM points p WHERE p.point_id = s.point_id)
), dates AS {{ window_dates }}, present AS (
    SELECT DISTINCT point_id, date_value FROM trend_readings JOIN dates USING (date_value) WHERE site_id = 140
)
SELECT *,
    (SELECT count(*) FROM dates) - (SELECT count(*) FROM present WHERE point_id = old_point_id) AS missing_before,
    (SELECT count(*) FROM dates)
        - (SELECT count(*) FROM present WHERE point_id = coalesce(new_point_id, old_point_id)) AS missing_after
FROM repairs
