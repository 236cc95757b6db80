-- The runs of 20-second slots with five times the traffic of the 30 slots before.
WITH slots AS (SELECT event_time // 20000 AS slot, count(*) AS traffic FROM {{history}} GROUP BY ALL),
hot AS (
    SELECT *, greatest(30, sum(traffic) OVER (ORDER BY slot RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING)) AS earlier
    FROM slots
    QUALIFY traffic * 30 >= earlier * 5
)
SELECT
    epoch_ms(min(slot) * 20000) AS burst_start,
    epoch_ms(max(slot) * 20000 + 20000) AS burst_end,
    sum(traffic)::BIGINT AS events,
    max(traffic) AS peak_events,
    arg_min(earlier, slot) / 30 AS baseline
FROM (SELECT *, slot - row_number() OVER (ORDER BY slot) AS run FROM hot)
GROUP BY run
