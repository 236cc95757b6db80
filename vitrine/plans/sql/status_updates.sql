-- The delivery updates that have an order and a status, each with its predecessor.
SELECT *, lag(delivery_status) OVER flow AS previous_status, lag(event_time) OVER flow AS previous_time
FROM {{history}}
WHERE event_type = 'delivery_update' AND order_id IS NOT NULL AND delivery_status IS NOT NULL
WINDOW flow AS (PARTITION BY order_id ORDER BY event_time, event_id)
