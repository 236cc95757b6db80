-- Revenue from the history and from the topic's events that it lacks.
WITH known AS {{history}},
live AS (
    SELECT epoch_ms(event_time)::DATE AS event_day, lower(trim(category, ' ')) AS category, event_type, value, quantity
    FROM {{topic_events}} ANTI JOIN known USING (event_id)
    WHERE event_id IS NOT NULL AND event_type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY appended_at, partition_no, offset_no) = 1
)
SELECT
    event_day,
    category,
    coalesce(sum(value) FILTER (NOT is_live), 0)::DOUBLE AS history_revenue,
    coalesce(sum(value) FILTER (is_live), 0)::DOUBLE AS live_revenue,
    sum(value)::DOUBLE AS revenue,
    sum(quantity)::BIGINT AS units
FROM (SELECT *, false AS is_live FROM known UNION ALL BY NAME SELECT *, true AS is_live FROM live)
WHERE event_type = 'purchase' AND value IS NOT NULL
GROUP BY ALL
