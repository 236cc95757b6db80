-- The copies of each log line in the topic and in the raw files of its arrival day.
SELECT 'raw' AS destination, make_timestamp(epoch_us(received_at))::DATE::VARCHAR AS dt, line, count(*) AS copies
FROM log_lines
GROUP BY ALL
UNION ALL
SELECT 'topic', NULL, line, count(*) FROM log_lines GROUP BY line
