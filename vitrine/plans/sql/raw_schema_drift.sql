-- The lines per day, top-level field and JSON type, and how many of their values the declared schema loses.
WITH objects AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY dt) AS objects,
        ['event_id', 'event_type', 'user_id', 'session_id', 'city', 'product_id', 'category', 'price', 'quantity',
         'order_id', 'order_total', 'delivery_status', 'event_time', 'event_time_iso'] AS event_fields
    FROM {{parsed_raw_lines}}
    WHERE finished AND readable
), fields AS (
    SELECT
        *,
        json_type(line, '/' || replace(replace(field, '~', '~0'), '/', '~1')) AS kind,
        CASE
            WHEN kind IS NULL THEN 'missing'
            WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind)
        END AS json_type,
        list_contains(event_fields, field) AS declared,
        CASE field
            WHEN 'price' THEN price IS NULL
            WHEN 'order_total' THEN order_total IS NULL
            WHEN 'quantity' THEN quantity IS NULL
            WHEN 'event_time' THEN event_time IS NULL
            ELSE NOT declared
        END AS unread
    FROM (SELECT *, unnest(list_distinct(json_keys(line) || event_fields)) AS field FROM objects)
)
SELECT
    dt, field, json_type, declared,
    count(*) AS line_count,
    count(*) / any_value(objects) AS share,
    count(*) FILTER (unread AND json_type NOT IN ('missing', 'null')) AS dropped
FROM fields
GROUP BY dt, field, json_type, declared
