-- The topic's events, each with the greatest event time that was appended strictly before it.
SELECT
    *,
    max(event_time) OVER (ORDER BY epoch_us(appended_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
FROM {{topic_events}}
