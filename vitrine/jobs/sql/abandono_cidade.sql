-- Users with a cart, and those without a purchase that day, per day and city.
WITH clean AS {{daily_events}},
carts AS (SELECT DISTINCT dt, user_id, city FROM clean WHERE event_type = 'add_to_cart'),
buyers AS (SELECT DISTINCT dt, user_id, true AS bought FROM clean WHERE event_type = 'purchase' AND value IS NOT NULL)
SELECT
    city AS cidade,
    count(*) AS usuarios_com_carrinho,
    count(*) FILTER (bought IS NULL AND city IS NOT NULL) AS usuarios_abandonaram,
    (20000 * usuarios_abandonaram + count(*)) // (2 * count(*)) / 10000 AS taxa_abandono,
    dt
FROM carts LEFT JOIN buyers USING (dt, user_id)
GROUP BY dt, city
