-- The distinct products of each order, each with the number of orders that hold it.
SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
FROM (SELECT DISTINCT order_id, product_id FROM {{history}} WHERE event_type = 'purchase')
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
