-- The delivered orders bought in the last five days, with their delay and their hours to the door.
SELECT order_id, late AS delayed, lead_hours AS actual_hours
FROM {{order_outcomes}}
WHERE lead_hours IS NOT NULL AND dt IN (SELECT DISTINCT dt FROM shop_events ORDER BY dt DESC LIMIT 5)
