-- The keyed trend table.
SELECT
    strftime(window_end, '%Y%m%d%H%M%S') || '#' || ranking AS rowkey,
    strftime(window_start, '%Y-%m-%d %H:%M:%S.%g') AS window_start,
    strftime(window_end, '%Y-%m-%d %H:%M:%S.%g') AS window_end,
    ranking::VARCHAR AS ranking,
    product_id,
    category,
    views::VARCHAR AS views,
    add_carrinho::VARCHAR AS add_carrinho
FROM {{topic_rankings}}
