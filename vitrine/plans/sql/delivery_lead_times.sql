-- Delivery performance by city.
SELECT
    city,
    count(*) AS orders,
    count(lead_hours) AS delivered,
    count(*) FILTER (late) AS delayed,
    avg(lead_hours) AS mean_hours,
    list(lead_hours ORDER BY lead_hours NULLS LAST)[(9 * delivered + 9) // 10] AS p90_hours
FROM {{order_outcomes}}
GROUP BY city
