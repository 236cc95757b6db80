-- The topic's events that have an id, once each.
SELECT * FROM {{topic_events}} WHERE event_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY event_id) = 1
