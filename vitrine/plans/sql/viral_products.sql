-- The two-minute slots in which a product has five times the views of its 30 slots before.
WITH slots AS (
    SELECT product_id, event_time // 120000 AS slot, count(*) AS views
    FROM {{history}}
    WHERE event_type = 'view' AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    product_id,
    epoch_ms(slot * 120000) AS slot_start,
    views,
    greatest(30, sum(views) OVER earlier) / 30 AS baseline,
    views / sum(views) OVER (PARTITION BY slot) AS view_share
FROM slots
WINDOW earlier AS (PARTITION BY product_id ORDER BY slot RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY views * 30 >= greatest(30, sum(views) OVER earlier) * 5
