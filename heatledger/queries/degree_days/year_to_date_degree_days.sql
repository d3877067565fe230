WITH running AS (
    SELECT point_id, date_value, degree_days,
        sum(degree_days) OVER (PARTITION BY point_id, year(date_value) ORDER BY date_value) AS year_to_date,
        sum(degree_days) OVER (
            PARTITION BY point_id ORDER BY date_value RANGE INTERVAL 29 DAYS PRECEDING
        ) AS last_30_days
    FROM {{ rebuild_degree_days }}
    WHERE degree_days IS NOT NULL
)
SELECT today.*, earlier.year_to_date AS prior_year_to_date
FROM running today
ASOF LEFT JOIN running earlier
    ON earlier.point_id = today.point_id AND year(earlier.date_value) = year(today.date_value) - 1
    AND (today.date_value - INTERVAL 1 YEAR)::DATE >= earlier.date_value
