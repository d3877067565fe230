-- One row per hourly entry and element; the value is null unless it is a JSON number.
SELECT * EXCLUDE (entry), timezone(timezone, to_timestamp(epoch)) AS local_time,
    CASE WHEN json_type(entry, '$.' || element) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN json_extract_string(entry, '$.' || element)::DOUBLE END AS value
FROM (
    SELECT *, unnest((SELECT list(element) FROM {{ elements }})) AS element FROM {{ hourly_entries }}
)
