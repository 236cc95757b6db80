-- Clean events per arrival day and hour, with one column per type.
SELECT
    dt,
    hora,
    count(*) FILTER (event_type = 'view') AS "view",
    count(*) FILTER (event_type = 'add_to_cart') AS add_to_cart,
    count(*) FILTER (event_type = 'remove_from_cart') AS remove_from_cart,
    count(*) FILTER (event_type = 'purchase') AS purchase,
    count(*) FILTER (event_type = 'delivery_update') AS delivery_update,
    count(*) - "view" - add_to_cart - remove_from_cart - purchase - delivery_update AS other
FROM {{eventos_limpos}}
GROUP BY dt, hora
