-- The funnel per day and category. Rates are rounded half up in whole ten-thousandths.
SELECT
    category AS categoria,
    count(*) FILTER (event_type = 'view') AS visualizacoes,
    count(*) FILTER (event_type = 'add_to_cart') AS adicoes_carrinho,
    count(*) FILTER (event_type = 'purchase') AS itens_comprados,
    (20000 * adicoes_carrinho + visualizacoes) // nullif(2 * visualizacoes, 0) / 10000 AS taxa_view_carrinho,
    (20000 * itens_comprados + adicoes_carrinho) // nullif(2 * adicoes_carrinho, 0) / 10000 AS taxa_carrinho_compra,
    dt
FROM {{daily_events}}
WHERE category IS NOT NULL
GROUP BY dt, category
