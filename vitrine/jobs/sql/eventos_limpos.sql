-- The table of clean events.
SELECT * EXCLUDE (dt, value, event_day), hour(epoch_ms(event_time))::INTEGER AS hora, dt FROM {{daily_events}}
