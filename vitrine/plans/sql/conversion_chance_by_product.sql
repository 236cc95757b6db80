-- The chance of reaching a purchase from each product page, after 20 iterations.
WITH RECURSIVE moves AS (
    SELECT product_id, lead(event_type) OVER path AS next_type, lead(product_id) OVER path AS next_id
    FROM {{history}}
    WHERE session_id IS NOT NULL AND (event_type = 'purchase' OR event_type = 'view' AND product_id IS NOT NULL)
    WINDOW path AS (PARTITION BY session_id ORDER BY event_time, event_id)
    QUALIFY NOT bool_or(event_type = 'purchase') OVER path
),
chances AS (
    SELECT 0 AS iteration, product_id, count(*) AS total, 0::DOUBLE AS chance FROM moves GROUP BY product_id
    UNION ALL
    SELECT
        own.iteration + 1,
        own.product_id,
        count(*),
        avg(CASE next_type WHEN 'purchase' THEN 1 WHEN 'view' THEN onward.chance ELSE 0 END)
    FROM chances AS own
    JOIN moves ON moves.product_id = own.product_id
    LEFT JOIN chances AS onward ON onward.product_id = next_id
    WHERE own.iteration < 20
    GROUP BY own.iteration, own.product_id
)
SELECT product_id, total AS moves, chance FROM chances WHERE iteration = 20
