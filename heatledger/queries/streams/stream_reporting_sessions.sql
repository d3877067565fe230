WITH marked AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY point_id ORDER BY received_at) + INTERVAL 2 HOURS
        AS after_pause
    FROM (SELECT DISTINCT update_id, point_id, received_at FROM trend_updates WHERE point_id IS NOT NULL)
), sessions AS (
    SELECT point_id, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS updates
    FROM (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY point_id ORDER BY received_at) AS pauses
        FROM marked
    )
    GROUP BY point_id, pauses
)
SELECT *, date_sub('second', ended_at, lead(started_at) OVER (PARTITION BY point_id ORDER BY started_at))
    AS silent_seconds
FROM sessions
