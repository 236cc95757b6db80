-- The cart additions with catalogue and shopper data.
SELECT
    partition_no,
    offset_no,
    user_id,
    product_id,
    products.category AS catalog_category,
    products.price AS list_price,
    shoppers.city AS home_city,
    quantity * coalesce(added.price, products.price) AS cart_value,
    products.price - added.price AS discount
FROM {{topic_events}} AS added LEFT JOIN products USING (product_id) LEFT JOIN shoppers USING (user_id)
WHERE event_type = 'add_to_cart'
