-- Revenue per day and category. The mean price is rounded half up in whole cents.
WITH totals AS (
    SELECT dt, category, round(sum(value), 2) AS revenue, sum(quantity) AS items, count(DISTINCT order_id) AS orders
    FROM {{daily_events}}
    WHERE event_type = 'purchase' AND value IS NOT NULL
    GROUP BY ALL
)
SELECT
    category AS categoria,
    revenue::DOUBLE AS faturamento,
    items::BIGINT AS itens_vendidos,
    CASE WHEN category IS NOT NULL THEN orders END AS pedidos,
    sign(revenue) * sign(items) * (((abs(revenue) * 200)::HUGEINT + abs(items)) // nullif(2 * abs(items), 0)) / 100
        AS ticket_medio_item,
    dt
FROM totals
