-- Valid events once per arrival day, with standard city and category, their value and their day.
SELECT
    * REPLACE (
        array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(lower(trim(city, ' ')), ' ')], ' ')
            AS city,
        lower(trim(category, ' ')) AS category
    ),
    price::DECIMAL(24, 6) * quantity AS value,
    epoch_ms(event_time)::DATE AS event_day
FROM shop_events
WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dt, event_id) = 1
