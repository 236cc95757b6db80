-- Each day's orders by city and latest status of that day.
WITH clean AS {{daily_events}},
placed AS (
    SELECT dt, order_id, min(city) AS cidade, max(order_total)::DECIMAL(24, 6) AS total
    FROM clean
    WHERE event_type = 'purchase' AND value IS NOT NULL
    GROUP BY ALL
),
latest AS (
    SELECT dt, order_id, delivery_status, bool_or(delivery_status = 'atrasado') OVER (PARTITION BY dt, order_id) AS late
    FROM clean
    WHERE event_type = 'delivery_update'
    QUALIFY row_number() OVER (PARTITION BY dt, order_id ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT
    cidade,
    coalesce(delivery_status, 'sem_atualizacao') AS status_atual,
    count(*) AS pedidos,
    round(sum(total), 2)::DOUBLE AS valor_total,
    count(*) FILTER (late) AS pedidos_com_atraso,
    dt
FROM placed LEFT JOIN latest USING (dt, order_id)
GROUP BY ALL
