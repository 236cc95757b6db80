-- The news of undelivered orders that nothing followed for 24 hours.
WITH news AS (
    SELECT
        order_id, event_time, closed_through,
        count(*) FILTER (event_type = 'delivery_update' AND delivery_status = 'entregue') AS deliveries
    FROM {{topic_events}}
    WHERE event_type IN ('purchase', 'delivery_update') AND order_id IS NOT NULL
    GROUP BY ALL
)
SELECT order_id, epoch_ms(event_time) AS quiet_since, epoch_ms(event_time + 86400000) AS due_at
FROM news
WINDOW flow AS (PARTITION BY order_id ORDER BY event_time)
QUALIFY coalesce(lead(event_time) OVER flow > event_time + 86400000, true)
    AND sum(deliveries) OVER flow = 0
    AND event_time + 86400000 <= closed_through
