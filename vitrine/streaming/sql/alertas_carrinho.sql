-- The keyed alert table.
SELECT
    user_id || '#' || strftime(window_end, '%Y%m%d%H%M%S') AS rowkey,
    user_id,
    cidade,
    strftime(window_start, '%Y-%m-%d %H:%M:%S.%g') AS window_start,
    strftime(window_end, '%Y-%m-%d %H:%M:%S.%g') AS window_end,
    itens_adicionados::VARCHAR AS itens_adicionados,
    valor_carrinho::VARCHAR AS valor_carrinho
FROM {{topic_alerts}}
