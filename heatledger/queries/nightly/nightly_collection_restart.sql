WITH options AS (SELECT false AS keep_markers), all_writes AS {{ nightly_writes }}
SELECT site_id, date_value, count(*) AS readings, count(DISTINCT point_id) AS points,
    count(*) - count(numeric_value) AS null_values, count(rd_value) AS raw_texts, sum(numeric_value) AS value_sum
FROM (WITH written AS (FROM all_writes) FROM {{ readings_after }})
GROUP BY ALL
