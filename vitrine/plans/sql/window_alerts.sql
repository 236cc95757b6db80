-- The cart alerts per window of a relation "windowed": events with the bounds "opens" and "closes".
SELECT
    user_id,
    epoch_ms(opens) AS window_start,
    epoch_ms(closes) AS window_end,
    max(city) AS cidade,
    count(*) FILTER (event_type = 'add_to_cart') AS itens_adicionados,
    round(sum(value) FILTER (event_type = 'add_to_cart'), 2)::DOUBLE AS valor_carrinho
FROM windowed
WHERE user_id IS NOT NULL
GROUP BY user_id, opens, closes
HAVING count(*) FILTER (event_type = 'purchase') = 0 AND sum(value) FILTER (event_type = 'add_to_cart') >= 200
