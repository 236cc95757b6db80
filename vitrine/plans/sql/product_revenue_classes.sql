-- The catalogue ranked by revenue within each category.
WITH sold AS (
    SELECT product_id, round(sum(value), 2) AS total
    FROM {{history}}
    WHERE event_type = 'purchase' AND price > 0 AND quantity > 0
    GROUP BY product_id
),
listed AS (SELECT product_id, category, coalesce(total, 0) AS earned FROM products LEFT JOIN sold USING (product_id))
SELECT
    product_id,
    category,
    earned::DOUBLE AS revenue,
    (row_number() OVER ranked)::INTEGER AS position,
    (sum(earned) OVER ranked)::DOUBLE / nullif(sum(earned) OVER whole, 0)::DOUBLE AS running_share,
    CASE
        WHEN earned = 0 THEN 'unsold'
        WHEN 100 * (sum(earned) OVER ranked - earned) < 80 * sum(earned) OVER whole THEN 'A'
        WHEN 100 * (sum(earned) OVER ranked - earned) < 95 * sum(earned) OVER whole THEN 'B'
        ELSE 'C'
    END AS revenue_class
FROM listed
WINDOW whole AS (PARTITION BY category), ranked AS (PARTITION BY category ORDER BY earned DESC, product_id)
