-- Each session's most views within a minute, and whether that pace without any shopping makes it a crawler.
SELECT
    session_id,
    count(*) AS events,
    max(views) AS peak_views,
    max(views) >= 30 AND NOT bool_or(event_type IN ('add_to_cart', 'purchase')) AS is_crawler
FROM (
    SELECT *, count(*) FILTER (event_type = 'view') OVER minute AS views
    FROM {{history}}
    WHERE session_id IS NOT NULL
    WINDOW minute AS (PARTITION BY session_id ORDER BY event_time RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING)
)
GROUP BY session_id
