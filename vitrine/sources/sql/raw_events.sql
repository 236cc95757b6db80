-- The typed rows of the finished raw files.
SELECT
    event_id, event_type, user_id, session_id, city, product_id, category, price, quantity,
    order_id, order_total, delivery_status, event_time, event_time_iso, dt
FROM {{parsed_raw_lines}}
WHERE finished
