-- The products that each user viewed, added or bought, before and within the last three days.
SELECT DISTINCT user_id, product_id, dt IN (SELECT DISTINCT dt FROM shop_events ORDER BY dt DESC LIMIT 3) AS held_out
FROM {{history}}
WHERE event_type IN ('view', 'add_to_cart', 'purchase') AND user_id IS NOT NULL AND product_id IS NOT NULL
