-- Each day's raw rows, clean events and losses.
SELECT
    dt,
    count(*) AS brutos,
    count(*) FILTER (event_id IS NULL) AS sem_event_id,
    count(event_id) FILTER (event_type IS NULL) AS sem_event_type,
    count(event_id) FILTER (event_type IS NOT NULL AND event_time IS NULL) AS sem_event_time,
    count(valid_id) - count(DISTINCT valid_id) AS repetidos,
    count(DISTINCT valid_id) AS limpos,
    brutos - limpos AS descartados
FROM (
    SELECT *, CASE WHEN event_type IS NOT NULL AND event_time IS NOT NULL THEN event_id END AS valid_id
    FROM shop_events
)
GROUP BY dt
