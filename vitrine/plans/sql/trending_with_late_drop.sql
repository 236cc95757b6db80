-- The product ranking when events miss the windows that closed before they arrived.
WITH windowed AS (
    SELECT *, (event_time // 30000 - step) * 30000 AS opens, opens + 120000 AS closes
    FROM (SELECT *, unnest(range(4)) AS step FROM {{clocked_events}})
    WHERE closes <= closed_through AND (clock IS NULL OR closes > clock - 10000)
)
SELECT * FROM {{window_rankings}}
