-- The events that are not exactly once on both paths.
SELECT
    event_id,
    coalesce(hot.copies, 0) AS topic_copies,
    coalesce(cold.copies, 0) AS raw_copies,
    CASE
        WHEN topic_copies = 0 THEN 'missing_in_topic'
        WHEN raw_copies = 0 THEN 'missing_in_raw'
        ELSE 'repeated'
    END AS finding
FROM (SELECT event_id, count(*) AS copies FROM {{parsed_messages}} GROUP BY ALL) AS hot
FULL JOIN (SELECT event_id, count(*) AS copies FROM {{parsed_raw_lines}} GROUP BY ALL) AS cold USING (event_id)
WHERE event_id IS NOT NULL AND (topic_copies <> 1 OR raw_copies <> 1)
