-- The undelivered orders as known at the end of each day.
WITH known AS (
    SELECT
        calendar.dt,
        min(seen.dt) FILTER (event_type = 'purchase') AS first_day,
        max(order_total) FILTER (event_type = 'purchase') AS total,
        last(delivery_status ORDER BY event_time, event_id) FILTER (event_type = 'delivery_update') AS latest
    FROM (SELECT DISTINCT dt FROM shop_events) AS calendar
    JOIN {{history}} AS seen ON seen.dt <= calendar.dt
    WHERE order_id IS NOT NULL
    GROUP BY calendar.dt, order_id
    HAVING first_day IS NOT NULL
        AND count(*) FILTER (event_type = 'delivery_update' AND delivery_status = 'entregue') = 0
)
SELECT
    dt,
    coalesce(latest, 'sem_atualizacao') AS status,
    count(*) AS open_orders,
    coalesce(sum(total), 0) AS open_value,
    max(dt::DATE - first_day::DATE)::INTEGER AS oldest_days
FROM known
GROUP BY ALL
