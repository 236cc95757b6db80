-- Each day's alerted users, and those who bought within 24 hours.
WITH purchases AS (
    SELECT user_id, epoch_ms(event_time) AS bought_at FROM {{topic_events}} WHERE event_type = 'purchase'
),
cases AS (
    SELECT
        window_end::DATE AS alert_day,
        valor_carrinho,
        EXISTS (
            SELECT 1 FROM purchases
            WHERE purchases.user_id = alerts.user_id
                AND bought_at >= window_end AND bought_at < window_end + INTERVAL 24 HOUR
        ) AS recovered
    FROM {{topic_alerts}} AS alerts
    QUALIFY row_number() OVER (PARTITION BY user_id, alert_day ORDER BY window_end) = 1
)
SELECT
    alert_day,
    count(*) AS alerted_users,
    count(*) FILTER (recovered) AS recovered_users,
    recovered_users / alerted_users AS recovery_rate,
    sum(valor_carrinho) AS alerted_value,
    coalesce(sum(valor_carrinho) FILTER (recovered), 0) AS recovered_value
FROM cases
GROUP BY alert_day
