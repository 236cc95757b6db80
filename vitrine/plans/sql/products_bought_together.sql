-- Each product's five most frequent companions.
SELECT
    product_id,
    (row_number() OVER (PARTITION BY product_id ORDER BY shared_orders DESC, partner_id))::INTEGER AS ranking,
    partner_id,
    shared_orders,
    shared_orders / baskets AS confidence,
    confidence / (partner_baskets / (SELECT count(DISTINCT order_id) FROM {{basket_items}})) AS lift
FROM {{shared_orders}}
QUALIFY ranking <= 5
