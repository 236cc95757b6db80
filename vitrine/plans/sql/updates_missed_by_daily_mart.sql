-- Each day's delivery updates by when their order was bought.
WITH clean AS {{daily_events}},
placed AS (
    SELECT order_id, list(dt) AS bought_on FROM clean WHERE event_type = 'purchase' AND value IS NOT NULL GROUP BY ALL
)
SELECT
    dt,
    CASE
        WHEN order_id IS NULL THEN 'no_order_id'
        WHEN list_contains(bought_on, dt) THEN 'same_day'
        WHEN list_min(bought_on) < dt THEN 'earlier_order'
        WHEN list_max(bought_on) > dt THEN 'later_order'
        ELSE 'unknown_order'
    END AS kind,
    count(*) AS updates,
    count(DISTINCT order_id) AS orders,
    count(*) FILTER (delivery_status = 'atrasado') AS delay_reports
FROM clean LEFT JOIN placed USING (order_id)
WHERE event_type = 'delivery_update'
GROUP BY ALL
