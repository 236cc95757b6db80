-- Each purchase line with the latest view of that product by that user before it.
WITH known AS {{history}}
SELECT
    bought.event_id,
    bought.user_id,
    bought.product_id,
    seen.event_id AS view_event_id,
    bought.event_time - seen.event_time AS lag_ms,
    CASE WHEN seen.event_id IS NOT NULL THEN coalesce(bought.session_id = seen.session_id, false) END AS same_session
FROM known AS bought
LEFT JOIN (SELECT * FROM known WHERE event_type = 'view') AS seen
    ON seen.user_id = bought.user_id AND seen.product_id = bought.product_id AND seen.event_time <= bought.event_time
WHERE bought.event_type = 'purchase'
QUALIFY row_number() OVER (PARTITION BY bought.event_id ORDER BY seen.event_time DESC, seen.event_id DESC) = 1
