SELECT site_id, point_id, date_value, count(*) AS readings, count(rd_value) AS raw_texts,
    count(numeric_value) AS valued, sum(numeric_value) AS value_sum
FROM {{ updated_readings }}
GROUP BY ALL
HAVING bool_or(updated)
