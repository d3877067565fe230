WITH member_days AS (
    SELECT group_id, station_id, date_value FROM {{ missing_days }} JOIN {{ station_call_groups }} USING (station_id)
), outages AS (
    SELECT group_id AS station_id, min(date_value) AS first_date, max(date_value) AS last_date
    FROM (SELECT *, dense_rank() OVER (PARTITION BY group_id ORDER BY date_value)::INT AS place FROM member_days)
    GROUP BY group_id, date_value - place
), newest AS (
    FROM range_responses SEMI JOIN outages USING (station_id, first_date, last_date)
    QUALIFY row_number() OVER (PARTITION BY station_id, first_date ORDER BY response_id DESC) = 1
), accepted AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM newest
    QUALIFY bool_and(status IS NOT DISTINCT FROM 200) OVER (PARTITION BY station_id ORDER BY first_date)
), day_entries AS (
    SELECT *, row_number() OVER (ORDER BY response_id, day) AS entry_id
    FROM (
        SELECT * EXCLUDE (body, document), json_extract(document, '$.timezone') AS zone,
            unnest(json_extract(document, '$.days[*]')) AS day_entry,
            generate_subscripts(json_extract(document, '$.days[*]'), 1) AS day
        FROM accepted
    )
), decoded AS (
    WITH weather_responses AS (
        SELECT entry_id AS response_id, station_id, first_date AS request_date, fetched_at, status,
            json_object('timezone', zone, 'days', [day_entry])::VARCHAR AS body
        FROM day_entries
    )
    FROM {{ hourly_local_readings }}
), collected AS (
    SELECT e.point_name, e.point_id, h.date_value, h.time_value, h.value, m.station_id, d.response_id
    FROM decoded h
    JOIN day_entries d ON d.entry_id = h.response_id AND h.date_value BETWEEN d.first_date AND d.last_date
    JOIN member_days m ON m.group_id = d.station_id AND m.date_value = h.date_value
    JOIN {{ station_elements }} e ON e.station_id = m.station_id AND e.element = h.element
    QUALIFY row_number() OVER (
        PARTITION BY e.point_name, h.date_value, h.time_value ORDER BY m.station_id DESC, d.day DESC
    ) = 1
)
SELECT c.point_name, c.date_value, c.time_value,
    CASE WHEN c.value::VARCHAR NOT LIKE '%e%' THEN c.value::VARCHAR
        ELSE regexp_replace(c.value::VARCHAR::DECIMAL(38, 20)::VARCHAR, '(\.\d+?)0*$', '\1') END AS rd_value,
    c.value AS numeric_value,
    if(r.point_id IS NULL, 'insert', 'update') AS action,
    c.station_id, c.response_id
FROM collected c
LEFT JOIN trend_readings r
    ON r.site_id = 140 AND r.point_id = c.point_id AND r.date_value = c.date_value AND r.time_value = c.time_value
