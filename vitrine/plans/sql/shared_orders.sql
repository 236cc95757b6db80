-- The number of orders that each two products share.
WITH items AS {{basket_items}}
SELECT
    own.product_id,
    own.baskets,
    other.product_id AS partner_id,
    other.baskets AS partner_baskets,
    count(*) AS shared_orders
FROM items AS own JOIN items AS other ON own.order_id = other.order_id AND own.product_id <> other.product_id
GROUP BY ALL
