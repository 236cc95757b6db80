-- Per product, the users who viewed, then added, then bought.
WITH steps AS (SELECT * FROM {{history}} WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
viewed AS (
    SELECT *, min(event_time) FILTER (event_type = 'view') OVER (PARTITION BY user_id, product_id) AS first_step
    FROM steps
),
added AS (
    SELECT
        *,
        min(event_time) FILTER (event_type = 'add_to_cart' AND event_time >= first_step)
            OVER (PARTITION BY user_id, product_id) AS second_step
    FROM viewed
    WHERE first_step IS NOT NULL
)
SELECT
    product_id,
    count(DISTINCT user_id) AS viewers,
    count(DISTINCT user_id) FILTER (second_step IS NOT NULL) AS adders,
    count(DISTINCT user_id) FILTER (event_type = 'purchase' AND event_time >= second_step) AS buyers,
    adders / viewers AS add_rate,
    buyers / nullif(adders, 0) AS buy_rate
FROM added
GROUP BY product_id
