-- The cart alerts of a live run beside the complete ones.
WITH windowed AS (
    SELECT *, (event_time // 30000 - step) * 30000 AS opens, opens + 180000 AS closes
    FROM (SELECT *, unnest(range(6)) AS step FROM {{clocked_events}})
    WHERE closes <= closed_through AND (clock IS NULL OR closes > clock - 10000)
)
SELECT
    user_id,
    window_end,
    live.valor_carrinho AS live_value,
    complete.valor_carrinho AS complete_value,
    CASE
        WHEN complete_value IS NULL THEN 'false_alert'
        WHEN live_value IS NULL THEN 'missed'
        WHEN live_value <> complete_value THEN 'other_value'
        ELSE 'same'
    END AS finding
FROM {{window_alerts}} AS live FULL JOIN {{topic_alerts}} AS complete USING (user_id, window_end)
