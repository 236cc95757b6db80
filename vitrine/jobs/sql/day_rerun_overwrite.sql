-- Each day's clean events without and with its unfinished files.
WITH stored AS (
    SELECT dt, count(DISTINCT event_id) FILTER (finished) AS first_load, count(DISTINCT event_id) AS second_load
    FROM {{parsed_raw_lines}}
    WHERE event_type IS NOT NULL AND event_time IS NOT NULL AND NOT starts_with(file_name, '.')
    GROUP BY dt
)
SELECT dt, reloaded, coalesce(first_load, 0) AS rows_before, coalesce(second_load, 0) AS rows_after
FROM (SELECT dt, bool_or(starts_with(file_name, '_')) AS reloaded FROM raw_lines GROUP BY dt)
LEFT JOIN stored USING (dt)
