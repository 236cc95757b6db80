-- The users with a cart addition on each of the last three days, and whether they bought nothing that day.
SELECT dt, user_id, count(value) FILTER (event_type = 'purchase') = 0 AS abandoned
FROM {{history}}
WHERE user_id IS NOT NULL AND dt IN (SELECT DISTINCT dt FROM shop_events ORDER BY dt DESC LIMIT 3)
GROUP BY dt, user_id
HAVING bool_or(event_type = 'add_to_cart')
