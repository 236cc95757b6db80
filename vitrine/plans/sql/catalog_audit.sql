-- Each day's events that the catalogue or the shopper list does not bear out.
SELECT
    dt,
    count(*) AS events,
    count(seen.product_id) - count(products.product_id) AS unknown_product,
    count(seen.user_id) - count(shoppers.user_id) AS unknown_user,
    count(*) FILTER (seen.category <> lower(trim(products.category, ' '))) AS other_category,
    count(*) FILTER (abs(seen.price::DECIMAL(24, 6) - products.price::DECIMAL(24, 6)) > 0.005) AS other_price,
    count(*) FILTER (lower(seen.city) <> lower(trim(shoppers.city, ' '))) AS other_city
FROM {{history}} AS seen
LEFT JOIN products ON seen.product_id = products.product_id
LEFT JOIN shoppers ON seen.user_id = shoppers.user_id
GROUP BY dt
