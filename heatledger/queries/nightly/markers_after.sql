-- The change markers once `written` is stored; the including statement defines that and `options`.
WITH marked AS (
    SELECT DISTINCT point_id, date_value, 1713139200 AS new_records
    FROM written WHERE (SELECT keep_markers FROM options)
)
SELECT * FROM marked
UNION ALL
SELECT * FROM point_daily ANTI JOIN marked USING (point_id, date_value)
