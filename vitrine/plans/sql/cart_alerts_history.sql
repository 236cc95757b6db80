-- The cart alerts of the history's one-hour windows.
WITH windowed AS (
    SELECT *, (event_time // 300000 - step) * 300000 AS opens, opens + 3600000 AS closes
    FROM (SELECT *, unnest(range(12)) AS step FROM {{history}})
)
SELECT * FROM {{window_alerts}}
