-- The connected groups of products under the link to the most similar companion.
WITH RECURSIVE closest AS (
    SELECT product_id, partner_id AS closest_id
    FROM {{shared_orders}}
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY shared_orders / (baskets + partner_baskets - shared_orders) DESC, partner_id
    ) = 1
),
links AS (
    SELECT product_id AS member, closest_id AS neighbour FROM closest
    UNION
    SELECT closest_id, product_id FROM closest
),
reached AS (
    SELECT product_id, product_id AS member FROM {{basket_items}}
    UNION
    SELECT product_id, neighbour FROM reached JOIN links USING (member)
)
SELECT product_id, closest_id, min(member) AS family_id, count(*) AS family_size
FROM reached LEFT JOIN closest USING (product_id)
GROUP BY ALL
