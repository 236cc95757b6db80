-- The rows of every warehouse table and day.
SELECT table_name, dt, count(*) AS row_count
FROM (
    SELECT 'eventos_limpos' AS table_name, dt FROM {{eventos_limpos}}
    UNION ALL SELECT 'faturamento_categoria', dt FROM {{faturamento_categoria}}
    UNION ALL SELECT 'funil_conversao', dt FROM {{funil_conversao}}
    UNION ALL SELECT 'abandono_cidade', dt FROM {{abandono_cidade}}
    UNION ALL SELECT 'status_entregas', dt FROM {{status_entregas}}
)
GROUP BY ALL
