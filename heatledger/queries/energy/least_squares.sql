-- One baseline per distinct `fit` among the rows of `fit_days`, which the including statement defines.
WITH terms AS (
    SELECT fit, energy, count(*) FILTER (hdd > 0.001) OVER days >= 10 AS heats,
        count(*) FILTER (cdd > 0.001) OVER days >= 10 AS cools, hdd * heats::INT AS h, cdd * cools::INT AS c
    FROM fit_days
    WHERE year(date_value) = 2023
    WINDOW days AS (PARTITION BY fit)
), moments AS (
    SELECT fit, avg(energy) AS e_mean, avg(h) AS h_mean, avg(c) AS c_mean, covar_pop(h, c) AS hc,
        if(heats, var_pop(h), 1) AS hh, if(cools, var_pop(c), 1) AS cc,
        covar_pop(h, energy) AS he, covar_pop(c, energy) AS ce
    FROM terms
    GROUP BY fit, heats, cools
    HAVING count(*) >= 60
), solved AS (
    SELECT fit, (he * cc - ce * hc) / (hh * cc - hc * hc) AS heating_slope,
        (ce * hh - he * hc) / (hh * cc - hc * hc) AS cooling_slope,
        e_mean - heating_slope * h_mean - cooling_slope * c_mean AS intercept
    FROM moments
    WHERE hh * cc - hc * hc > 1e-10 * (hh + h_mean ** 2) * (cc + c_mean ** 2)
)
SELECT fit, count(*) AS days, intercept, heating_slope, cooling_slope,
    sqrt(avg((energy - intercept - heating_slope * h - cooling_slope * c) ** 2)) AS rmse,
    CASE WHEN min(energy) < max(energy) THEN 1 - rmse ** 2 / var_pop(energy) END AS r_squared
FROM terms JOIN solved USING (fit)
GROUP BY fit, intercept, heating_slope, cooling_slope
