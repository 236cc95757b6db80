-- The state of each order after the whole history.
SELECT
    order_id,
    count(*) FILTER (is_line) AS order_lines,
    epoch_ms(min(event_time) FILTER (is_line)) AS placed_at,
    max(order_total) FILTER (is_line) AS order_value,
    coalesce(last(delivery_status ORDER BY event_time, event_id) FILTER (NOT is_line), 'sem_atualizacao') AS status,
    epoch_ms(max(event_time) FILTER (NOT is_line)) AS status_at,
    count(*) FILTER (NOT is_line AND delivery_status = 'atrasado') > 0 AS ever_delayed
FROM (SELECT *, event_type = 'purchase' AS is_line FROM {{history}})
WHERE event_type IN ('purchase', 'delivery_update') AND order_id IS NOT NULL
GROUP BY order_id
