-- The last two lines of each log and topic partition.
SELECT *
FROM (
    SELECT 'log' AS layer, log_file AS origin, byte_offset AS position, received_at AS arrived_at, line FROM log_lines
    UNION ALL
    SELECT 'topic', partition_no::VARCHAR, offset_no, appended_at, payload FROM topic_messages
)
QUALIFY row_number() OVER (PARTITION BY layer, origin ORDER BY position DESC) <= 2
