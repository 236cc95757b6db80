-- Revenue, orders and buyers for every subset of day, city and category.
SELECT
    grouping(dt, city, category)::INTEGER AS summed_over,
    dt,
    city,
    category,
    sum(value)::DOUBLE AS revenue,
    sum(quantity)::BIGINT AS units,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT user_id) AS buyers
FROM {{history}}
WHERE event_type = 'purchase' AND value IS NOT NULL
GROUP BY CUBE (dt, city, category)
HAVING count(*) > 0
