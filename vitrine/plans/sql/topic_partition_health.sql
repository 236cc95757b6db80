-- Each partition's messages, offset gaps, messages without a time, and silences of more than 30 s.
WITH arrivals AS (SELECT *, epoch_us(appended_at) // 1000 AS arrival FROM {{parsed_messages}}),
silences AS (SELECT *, arrival - lag(arrival) OVER (PARTITION BY partition_no ORDER BY arrival) AS ms FROM arrivals)
SELECT
    partition_no,
    count(*) AS messages,
    max(offset_no) - min(offset_no) + 1 - count(*) AS missing_offsets,
    count(*) FILTER (event_time IS NULL) AS skipped_messages,
    count(*) FILTER (ms > 30000) AS idle_spells,
    max(ms) FILTER (ms > 30000) AS longest_idle_ms
FROM silences
GROUP BY partition_no
