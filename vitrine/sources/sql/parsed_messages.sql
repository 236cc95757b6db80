-- Every message of the topic with its event fields.
WITH lines AS (SELECT partition_no, offset_no, appended_at, payload AS line FROM topic_messages)
SELECT * FROM {{parsed_lines}}
