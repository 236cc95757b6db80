-- Valid events once, as they first arrived.
SELECT * FROM {{daily_events}} QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY dt) = 1
