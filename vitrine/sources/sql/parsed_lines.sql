-- The rows of a relation "lines" with the event fields of their column "line".
WITH objects AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END::JSON AS object
    FROM lines
)
SELECT
    * EXCLUDE (object),
    object IS NOT NULL AS readable,
    object ->> '$.event_id' AS event_id,
    object ->> '$.event_type' AS event_type,
    object ->> '$.user_id' AS user_id,
    object ->> '$.session_id' AS session_id,
    object ->> '$.city' AS city,
    object ->> '$.product_id' AS product_id,
    object ->> '$.category' AS category,
    try_cast((object -> '$.price')::VARCHAR AS DOUBLE) AS price,
    try_cast(regexp_extract((object -> '$.quantity')::VARCHAR, '^-?\d+$') AS INTEGER) AS quantity,
    object ->> '$.order_id' AS order_id,
    try_cast((object -> '$.order_total')::VARCHAR AS DOUBLE) AS order_total,
    object ->> '$.delivery_status' AS delivery_status,
    try_cast(regexp_extract((object -> '$.event_time')::VARCHAR, '^-?\d+$') AS BIGINT) AS event_time,
    object ->> '$.event_time_iso' AS event_time_iso
FROM objects
