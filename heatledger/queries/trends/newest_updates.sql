-- The winning update of each reading.
SELECT * FROM {{ valid_updates }}
QUALIFY update_id = max(update_id) OVER (PARTITION BY site_id, point_id, date_value, time_value)
