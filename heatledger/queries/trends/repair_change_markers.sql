SELECT * REPLACE (1713139200::BIGINT AS new_records)
FROM {{ audit_point_daily }}
ANTI JOIN degree_day_points USING (point_id)
ANTI JOIN (FROM points WHERE point_type = 7) USING (point_id)
WHERE finding != 'no_readings'
