-- The events and windows lost for each allowed lateness.
WITH judged AS (
    SELECT
        delay_s,
        event_time,
        clock - delay_s * 1000 AS watermark,
        len([step FOR step IN range(1, 5) IF (event_time // 30000 + step) * 30000 <= clock - delay_s * 1000]) AS lost
    FROM (SELECT unnest([0, 2, 5, 10, 20, 30, 60]) AS delay_s) LEFT JOIN {{clocked_events}} ON true
)
SELECT
    delay_s,
    count(event_time) AS events,
    count(*) FILTER (event_time < watermark) AS behind,
    count(*) FILTER (lost BETWEEN 1 AND 3) AS partly_lost,
    count(*) FILTER (lost = 4) AS fully_lost,
    sum(lost)::BIGINT AS lost_windows
FROM judged
GROUP BY delay_s
