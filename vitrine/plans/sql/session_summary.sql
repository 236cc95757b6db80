-- One row per shopping session.
SELECT
    session_id,
    min(user_id) AS user_id,
    epoch_ms(min(event_time)) AS started_at,
    max(event_time) - min(event_time) AS duration_ms,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'add_to_cart') AS adds,
    count(*) FILTER (event_type = 'remove_from_cart') AS removals,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT product_id) AS distinct_products,
    first(product_id ORDER BY event_time, event_id) FILTER (product_id IS NOT NULL) AS entry_product_id,
    coalesce(sum(value) FILTER (event_type = 'purchase'), 0)::DOUBLE AS revenue,
    CASE WHEN purchases > 0 THEN 'bought' WHEN adds > 0 THEN 'abandoned' ELSE 'browsed' END AS outcome
FROM {{history}}
WHERE session_id IS NOT NULL AND event_type IN ('view', 'add_to_cart', 'remove_from_cart', 'purchase')
GROUP BY session_id
