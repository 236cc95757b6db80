-- The top five products per window of a relation "windowed": events with the bounds "opens" and "closes".
SELECT
    epoch_ms(opens) AS window_start,
    epoch_ms(closes) AS window_end,
    (row_number() OVER (PARTITION BY closes ORDER BY views DESC, product_id, category NULLS FIRST))::INTEGER AS ranking,
    product_id, category, views, add_carrinho
FROM (
    SELECT
        opens, closes, product_id, category,
        count(*) FILTER (event_type = 'view') AS views,
        count(*) FILTER (event_type = 'add_to_cart') AS add_carrinho
    FROM windowed
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY ranking <= 5
