-- The current delivery status of each order in the topic.
SELECT
    order_id,
    coalesce(last(delivery_status ORDER BY event_time, event_id), 'sem_atualizacao') AS status,
    epoch_ms(max(event_time)) AS status_at,
    count(*) FILTER (delivery_status = 'atrasado') > 0 AS ever_delayed,
    epoch_ms(min(event_time) FILTER (delivery_status = 'entregue')) AS delivered_at
FROM {{unique_topic_events}}
WHERE event_type = 'delivery_update' AND order_id IS NOT NULL
GROUP BY order_id
