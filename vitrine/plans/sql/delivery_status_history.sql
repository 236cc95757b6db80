-- Each order's statuses as periods.
SELECT
    order_id,
    (row_number() OVER flow)::INTEGER AS period_no,
    delivery_status AS status,
    epoch_ms(event_time) AS valid_from,
    epoch_ms(lead(event_time) OVER flow) AS valid_to,
    valid_to IS NULL AS is_current
FROM {{status_updates}}
WHERE delivery_status IS DISTINCT FROM previous_status
WINDOW flow AS (PARTITION BY order_id ORDER BY event_time, event_id)
