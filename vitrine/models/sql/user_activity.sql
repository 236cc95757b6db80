-- Each user's number of events of the four shopping types.
SELECT
    user_id,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'add_to_cart') AS adds,
    count(*) FILTER (event_type = 'remove_from_cart') AS removals,
    count(*) FILTER (event_type = 'purchase') AS purchases
FROM {{history}}
WHERE user_id IS NOT NULL
GROUP BY user_id
