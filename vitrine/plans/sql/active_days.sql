-- The days on which each user shopped.
SELECT user_id, event_day, bool_or(event_type = 'purchase') AS bought
FROM {{history}}
WHERE user_id IS NOT NULL AND event_type IN ('view', 'add_to_cart', 'remove_from_cart', 'purchase')
GROUP BY ALL
