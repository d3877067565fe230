SELECT date_trunc('month', date_value)::DATE AS month, count(*) AS readings, count(DISTINCT point_id) AS points,
    count(*) - count(rd_value) AS null_texts, count(*) FILTER (rd_value = '') AS empty_texts,
    count(*) - count(numeric_value) AS null_values, coalesce(sum(length(rd_value)), 0)::BIGINT AS text_length,
    sum(numeric_value) AS value_sum
FROM trend_readings
GROUP BY ALL
