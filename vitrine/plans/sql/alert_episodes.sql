-- The runs of a user's alerts that are 30 seconds apart.
WITH marked AS (
    SELECT *, lag(window_end) OVER (PARTITION BY user_id ORDER BY window_end) + INTERVAL 30 SECOND AS expected_end
    FROM {{topic_alerts}}
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (window_end IS DISTINCT FROM expected_end)
            OVER (PARTITION BY user_id ORDER BY window_end) AS episode
    FROM marked
)
SELECT
    user_id,
    min(window_end) AS first_window_end,
    max(window_end) AS last_window_end,
    count(*) AS alerts,
    max(valor_carrinho) AS peak_value
FROM numbered
GROUP BY user_id, episode
