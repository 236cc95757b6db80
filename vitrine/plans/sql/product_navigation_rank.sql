-- Weighted PageRank of the viewed products after 20 iterations.
WITH RECURSIVE moves AS (
    SELECT product_id, lead(product_id) OVER (PARTITION BY session_id ORDER BY event_time, event_id) AS next_id
    FROM {{history}}
    WHERE event_type = 'view' AND session_id IS NOT NULL AND product_id IS NOT NULL
),
links AS (
    SELECT product_id, next_id, count(*) / sum(count(*)) OVER (PARTITION BY product_id) AS share
    FROM moves
    WHERE product_id <> next_id
    GROUP BY product_id, next_id
),
ranks AS (
    SELECT 0 AS iteration, product_id, 1 / count(*) OVER () AS score FROM moves GROUP BY product_id
    UNION ALL
    SELECT
        iteration + 1,
        product_id,
        0.85 * coalesce(inflow, 0)
            + (0.15 + 0.85 * sum(CASE WHEN product_id IN (SELECT product_id FROM links) THEN 0 ELSE score END) OVER ())
            / count(*) OVER ()
    FROM ranks
    LEFT JOIN (SELECT next_id, sum(score * share) AS inflow FROM ranks JOIN links USING (product_id) GROUP BY next_id)
        ON next_id = product_id
    WHERE iteration < 20
)
SELECT product_id, score, (SELECT count(*) FROM links WHERE next_id = ranks.product_id) AS in_links
FROM ranks
WHERE iteration = 20
