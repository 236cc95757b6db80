-- The raw lines that the daily job discards, with the reason.
WITH judged AS (
    SELECT
        *,
        CASE
            WHEN NOT readable THEN 'unreadable'
            WHEN event_id IS NULL THEN 'no_event_id'
            WHEN event_type IS NULL THEN 'no_event_type'
            WHEN event_time IS NULL THEN 'no_event_time'
        END AS fault
    FROM {{parsed_raw_lines}}
    WHERE finished
)
SELECT dt, file_name, line_no, coalesce(fault, 'repeat') AS reason, line
FROM judged
QUALIFY fault IS NOT NULL OR row_number() OVER (PARTITION BY dt, event_id, fault ORDER BY file_name, line_no) > 1
