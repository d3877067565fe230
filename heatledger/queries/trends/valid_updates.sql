-- Each update with a complete key and a well-formed time, once.
SELECT DISTINCT * FROM trend_updates
WHERE site_id IS NOT NULL AND point_id IS NOT NULL AND date_value IS NOT NULL
    AND regexp_full_match(time_value, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
