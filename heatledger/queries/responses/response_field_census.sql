WITH fields AS (
    SELECT response_id, fetched_at, f.key AS field,
        CASE WHEN f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN f.type = 'VARCHAR' THEN 'string' ELSE lower(f.type) END AS kind
    FROM {{ hourly_entries }} e, LATERAL json_each(e.entry) f
    WHERE json_type(e.entry) = 'OBJECT'
)
SELECT field, kind, count(*) AS records, count(DISTINCT response_id) AS responses, min(fetched_at) AS first_seen,
    kind = 'number' AND (field = 'datetimeEpoch' OR field IN (SELECT element FROM {{ elements }})) AS expected
FROM fields
GROUP BY field, kind
