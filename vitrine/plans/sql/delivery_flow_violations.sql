-- The updates that break the six-stage flow.
WITH staged AS (
    SELECT
        *,
        list_position(
            ['aprovado', 'em_separacao', 'enviado', 'em_transito', 'saiu_para_entrega', 'entregue'], delivery_status
        ) AS stage
    FROM {{status_updates}}
)
SELECT
    event_id,
    order_id,
    delivery_status,
    coalesce(max(stage) OVER earlier, 0)::INTEGER AS stage_reached,
    CASE
        WHEN stage < stage_reached THEN 'backward'
        WHEN stage = stage_reached THEN 'repeated'
        WHEN stage > stage_reached + 1 THEN 'skipped'
        WHEN stage IS NOT NULL THEN NULL
        WHEN delivery_status <> 'atrasado' THEN 'unknown_status'
        WHEN bool_or(delivery_status = 'atrasado') OVER earlier THEN 'repeated'
        WHEN stage_reached < 3 THEN 'early_delay'
        WHEN stage_reached = 6 THEN 'delay_after_delivery'
    END AS violation
FROM staged
WINDOW earlier AS (PARTITION BY order_id ORDER BY event_time, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY violation IS NOT NULL
