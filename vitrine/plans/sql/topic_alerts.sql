-- The cart alerts of the topic's closed three-minute windows.
WITH windowed AS (
    SELECT *, (event_time // 30000 - step) * 30000 AS opens, opens + 180000 AS closes
    FROM (SELECT *, unnest(range(6)) AS step FROM {{topic_events}})
    WHERE closes <= closed_through
)
SELECT * FROM {{window_alerts}}
