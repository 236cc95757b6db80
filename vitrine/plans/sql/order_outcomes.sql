-- Each purchased order with its first purchase day, its city, its delay and its hours to the door.
SELECT *, CASE WHEN arrived >= placed THEN (arrived - placed) / 3600000 END AS lead_hours
FROM (
    SELECT
        order_id,
        min(dt) FILTER (event_type = 'purchase') AS dt,
        min(city) FILTER (event_type = 'purchase') AS city,
        min(event_time) FILTER (event_type = 'purchase') AS placed,
        min(event_time) FILTER (event_type = 'delivery_update' AND delivery_status = 'entregue') AS arrived,
        count(*) FILTER (event_type = 'delivery_update' AND delivery_status = 'atrasado') > 0 AS late
    FROM {{history}}
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
WHERE placed IS NOT NULL
