-- One alert per closed visit with a valuable cart and no purchase.
WITH gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS gap FROM {{topic_events}}
),
visits AS (SELECT *, count(*) FILTER (gap > 180000) OVER (PARTITION BY user_id ORDER BY event_time) AS visit FROM gaps),
windowed AS (
    SELECT *, min(event_time) OVER same_visit AS opens, max(event_time) OVER same_visit + 180000 AS closes
    FROM visits
    WINDOW same_visit AS (PARTITION BY user_id, visit)
    QUALIFY closes <= closed_through
)
SELECT * RENAME (window_start AS session_start, window_end AS session_end) FROM {{window_alerts}}
