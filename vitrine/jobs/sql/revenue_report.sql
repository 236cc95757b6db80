-- The revenue mart, numbered from the highest revenue down.
SELECT
    row_number() OVER (ORDER BY faturamento DESC, dt, categoria NULLS FIRST) AS position,
    dt, categoria, faturamento, pedidos
FROM {{faturamento_categoria}}
