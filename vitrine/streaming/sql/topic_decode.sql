-- The readable messages as typed rows.
SELECT * EXCLUDE (appended_at, line, readable, event_time_iso), epoch_ms(event_time) AS ts
FROM {{parsed_messages}}
WHERE readable
