-- Recency, frequency and spend of each buyer, scored by rank.
WITH buyers AS (
    SELECT
        user_id,
        epoch_ms(max(event_time)) AS last_purchase_at,
        count(DISTINCT order_id) AS orders,
        round(sum(value), 2)::DOUBLE AS spend
    FROM {{history}}
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND value IS NOT NULL
    GROUP BY user_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY last_purchase_at) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM buyers
