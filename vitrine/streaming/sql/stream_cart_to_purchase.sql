-- The cart additions paired with the purchases of the following hour.
WITH once AS {{unique_topic_events}}
SELECT
    added.event_id AS add_event_id,
    bought.event_id AS purchase_event_id,
    user_id,
    product_id,
    bought.event_time - added.event_time AS wait_ms
FROM once AS added JOIN once AS bought USING (user_id, product_id)
WHERE added.event_type = 'add_to_cart' AND bought.event_type = 'purchase' AND wait_ms BETWEEN 0 AND 3600000
