SELECT CASE WHEN grouping(building_id) = 0 THEN 'building' WHEN grouping(site) = 0 THEN 'site' ELSE 'all' END
        AS level,
    coalesce(building_id, site, 0) AS subject_id, month, count(*) AS building_days,
    count(DISTINCT building_id) AS buildings, sum(energy) AS energy, avg(hdd) AS mean_hdd, avg(cdd) AS mean_cdd
FROM (
    SELECT *, coalesce(site_id, -1) AS site, date_trunc('month', date_value)::DATE AS month
    FROM {{ building_energy_days }} JOIN buildings USING (building_id)
)
GROUP BY GROUPING SETS ((month, building_id), (month, site), (month))
