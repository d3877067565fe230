SELECT site_id, point_id, date_value + time_value::TIME AS local_time, numeric_value, update_id, received_at
FROM {{ valid_updates }}
WHERE numeric_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, point_id ORDER BY date_value DESC, time_value DESC, update_id DESC) = 1
