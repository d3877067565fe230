-- The exact figures that active_points_approx estimates.
SELECT coalesce(site_id::VARCHAR, 'all') AS site, coalesce(year_month, 'all') AS month, count(*) AS readings,
    count(DISTINCT point_id) AS points, count(DISTINCT (point_id, date_value)) AS point_days
FROM (SELECT *, strftime(date_value, '%Y-%m') AS year_month FROM trend_readings WHERE numeric_value IS NOT NULL)
GROUP BY CUBE (site_id, year_month)
