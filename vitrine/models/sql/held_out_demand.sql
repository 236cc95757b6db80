-- The units sold per category in each of the last 72 hours, and in the same hour a week before.
WITH sales AS (
    SELECT products.category, date_trunc('hour', epoch_ms(event_time)) AS hour_start, sum(quantity)::BIGINT AS units
    FROM {{history}} JOIN products USING (product_id)
    WHERE event_type = 'purchase'
    GROUP BY ALL
),
horizon AS (
    SELECT unnest(range(max(dt)::TIMESTAMP - INTERVAL 2 DAY, max(dt)::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 HOUR))
        AS hour_start
    FROM shop_events
)
SELECT category, hour_start, coalesce(sales.units, 0) AS actual_units, coalesce(earlier.units, 0) AS week_before
FROM (SELECT DISTINCT category, hour_start FROM products, horizon)
LEFT JOIN sales USING (category, hour_start)
LEFT JOIN (SELECT * REPLACE (hour_start + INTERVAL 7 DAY AS hour_start) FROM sales) AS earlier
    USING (category, hour_start)
