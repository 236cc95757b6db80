-- The moves between statuses and their durations.
SELECT
    previous_status AS from_status,
    delivery_status AS to_status,
    count(*) AS moves,
    avg(duration) AS mean_s,
    list(duration ORDER BY duration)[(moves + 1) // 2] AS median_s,
    list(duration ORDER BY duration)[(9 * moves + 9) // 10] AS p90_s
FROM (SELECT *, (event_time - previous_time) / 1000 AS duration FROM {{status_updates}})
WHERE duration IS NOT NULL
GROUP BY previous_status, delivery_status
