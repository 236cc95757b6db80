-- Both keyed tables in one list.
SELECT 'trending_produtos' AS table_name, rowkey, window_end, product_id AS subject, views AS measure
FROM {{trending_produtos}}
UNION ALL
SELECT 'alertas_carrinho', rowkey, window_end, user_id, valor_carrinho FROM {{alertas_carrinho}}
