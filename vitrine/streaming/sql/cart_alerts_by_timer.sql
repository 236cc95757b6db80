-- The fired timers with a valuable cart, by following each user's additions and purchases in turn.
WITH RECURSIVE steps AS (
    SELECT
        user_id, event_time, closed_through, event_type = 'purchase' AS buys, coalesce(value, 0) AS value,
        row_number() OVER (PARTITION BY user_id ORDER BY event_time, buys) AS step
    FROM {{topic_events}}
    WHERE user_id IS NOT NULL AND event_type IN ('add_to_cart', 'purchase')
),
carts AS (
    SELECT DISTINCT user_id, 0::BIGINT AS step, NULL::BIGINT AS due, 0::BIGINT AS adds, 0::DECIMAL(38, 6) AS total
    FROM steps
    UNION ALL
    SELECT
        steps.user_id,
        steps.step,
        CASE WHEN buys THEN NULL WHEN due > event_time THEN due ELSE event_time + 180000 END,
        CASE WHEN due > event_time THEN adds + 1 ELSE 1 END,
        CASE WHEN due > event_time THEN total + value ELSE value END
    FROM carts JOIN steps ON steps.user_id = carts.user_id AND steps.step = carts.step + 1
)
SELECT carts.user_id, epoch_ms(due) AS due_at, adds AS itens_adicionados, round(total, 2)::DOUBLE AS valor_carrinho
FROM carts LEFT JOIN steps ON steps.user_id = carts.user_id AND steps.step = carts.step + 1
WHERE due <= coalesce(steps.event_time, due) AND due <= (SELECT max(closed_through) FROM steps) AND total >= 200
