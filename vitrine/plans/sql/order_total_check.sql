-- The orders whose lines do not add up to their total.
SELECT
    order_id,
    count(*) AS order_lines,
    sum(value)::DOUBLE AS lines_total,
    max(order_total) AS stated_total,
    CASE
        WHEN count(value) < count(*) THEN 'incomplete_line'
        WHEN stated_total IS NULL THEN 'no_total'
        WHEN count(DISTINCT order_total) > 1 THEN 'conflicting_totals'
        WHEN abs(sum(value) - stated_total::DECIMAL(24, 6)) > 0.005 THEN 'mismatch'
    END AS finding
FROM {{history}}
WHERE event_type = 'purchase' AND order_id IS NOT NULL
GROUP BY order_id
HAVING finding IS NOT NULL
