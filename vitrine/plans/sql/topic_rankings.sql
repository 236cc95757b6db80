-- The top five products of the topic's closed two-minute windows.
WITH windowed AS (
    SELECT *, (event_time // 30000 - step) * 30000 AS opens, opens + 120000 AS closes
    FROM (SELECT *, unnest(range(4)) AS step FROM {{topic_events}})
    WHERE closes <= closed_through
)
SELECT * FROM {{window_rankings}}
