-- The carts at the end, by applying each change since the user's last purchase in turn.
WITH since_purchase AS (
    SELECT
        *,
        CASE event_type WHEN 'add_to_cart' THEN quantity WHEN 'remove_from_cart' THEN -quantity END::BIGINT AS change
    FROM {{history}}
    WHERE user_id IS NOT NULL
    QUALIFY NOT bool_or(event_type = 'purchase') OVER (PARTITION BY user_id ORDER BY event_time DESC, event_id DESC)
),
carts AS (
    SELECT
        user_id,
        product_id,
        list_reduce([0] || list(change ORDER BY event_time, event_id), lambda held, step: greatest(held + step, 0))
            AS held,
        max(event_time) FILTER (change > 0) AS added,
        last(price ORDER BY event_time, event_id) FILTER (change > 0) AS last_price
    FROM since_purchase
    WHERE change IS NOT NULL AND product_id IS NOT NULL AND quantity > 0
    GROUP BY user_id, product_id
)
SELECT user_id, product_id, held AS quantity, epoch_ms(added) AS last_added_at, held * last_price AS cart_value
FROM carts
WHERE held > 0
