-- The sales of each closed minute per category.
SELECT
    epoch_ms(event_time // 60000 * 60000) AS minute_start,
    lower(trim(category, ' ')) AS category,
    count(*) AS purchase_lines,
    sum(quantity)::BIGINT AS units,
    sum(value)::DOUBLE AS revenue
FROM {{unique_topic_events}}
WHERE event_type = 'purchase' AND value IS NOT NULL AND (event_time // 60000 + 1) * 60000 <= closed_through
GROUP BY ALL
