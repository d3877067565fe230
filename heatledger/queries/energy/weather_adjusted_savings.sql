SELECT *, expected_energy - actual_energy AS savings,
    sum(expected_energy - actual_energy) OVER (PARTITION BY building_id ORDER BY month) AS savings_to_date
FROM (
    SELECT building_id, date_trunc('month', date_value)::DATE AS month, count(*) AS days,
        sum(energy) AS actual_energy, sum(intercept + heating_slope * hdd + cooling_slope * cdd) AS expected_energy
    FROM {{ building_energy_days }} JOIN {{ energy_degree_day_fit }} USING (building_id)
    WHERE date_value >= DATE '2024-01-01'
    GROUP BY ALL
)
