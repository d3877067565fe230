WITH merged AS {{ updated_readings }}
FROM (WITH trend_readings AS (FROM merged) FROM {{ load_trend_export }})
