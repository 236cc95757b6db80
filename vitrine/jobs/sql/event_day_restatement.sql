-- Events and revenue per event day and day of first arrival.
SELECT event_day, dt, count(*) AS events, coalesce(sum(value) FILTER (event_type = 'purchase'), 0)::DOUBLE AS revenue
FROM {{history}}
GROUP BY ALL
