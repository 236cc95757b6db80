-- The topic's events that have a time, and the instant through which windows have closed.
SELECT *, price::DECIMAL(24, 6) * quantity AS value, max(event_time) OVER () - 10000 AS closed_through
FROM {{parsed_messages}}
WHERE event_time IS NOT NULL
