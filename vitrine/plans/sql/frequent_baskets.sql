-- The frequent sets of products, grown by intersecting the lists of orders that hold them.
WITH RECURSIVE items AS {{basket_items}},
singles AS (
    SELECT product_id, list(order_id) AS holders, (SELECT count(DISTINCT order_id) FROM items) AS total
    FROM items
    GROUP BY product_id
    HAVING count(*) >= 2
),
frequent AS (
    SELECT [product_id] AS members, holders, total FROM singles WHERE len(holders) * 1000 >= total
    UNION ALL
    SELECT members || [product_id], list(order_id), total
    FROM (SELECT members, total, unnest(holders) AS order_id FROM frequent) JOIN items USING (order_id)
    WHERE product_id > members[-1]
    GROUP BY members, product_id, total
    HAVING count(*) >= 2 AND count(*) * 1000 >= total
)
SELECT
    array_to_string(members, ',') AS product_ids,
    len(members)::INTEGER AS set_size,
    len(holders) AS orders,
    len(holders) / total AS support
FROM frequent
