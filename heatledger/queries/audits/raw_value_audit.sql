SELECT *,
    CASE
        WHEN parsed_value IS NULL AND numeric_value IS NOT NULL THEN 'no_number'
        WHEN parsed_value IS NOT NULL AND numeric_value IS NULL THEN 'lost_value'
        WHEN abs(parsed_value - numeric_value) > 0.000001 THEN 'differs'
    END AS finding
FROM (
    SELECT *, try_cast(regexp_extract(rd_value, '-?[0-9]+(\.[0-9]+)?') AS DOUBLE) AS parsed_value
    FROM trend_readings WHERE rd_value IS NOT NULL
)
WHERE finding IS NOT NULL
