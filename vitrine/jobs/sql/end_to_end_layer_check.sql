-- The rows of every layer, with each layer derived from the log lines.
WITH topic_messages AS (
    SELECT 0 AS partition_no, 0 AS offset_no, received_at AS appended_at, line AS payload FROM log_lines
),
raw_lines AS (
    SELECT 'part' AS file_name, make_timestamp(epoch_us(received_at))::DATE::VARCHAR AS dt, line FROM log_lines
),
shop_events AS {{raw_events}}
SELECT 'log' AS layer, count(*) AS row_count FROM log_lines
UNION ALL SELECT 'topic', count(*) FROM topic_messages
UNION ALL SELECT 'raw', count(*) FROM raw_lines
UNION ALL SELECT 'trending_produtos', count(*) FROM {{trending_produtos}}
UNION ALL SELECT 'alertas_carrinho', count(*) FROM {{alertas_carrinho}}
UNION ALL SELECT 'eventos_limpos', count(*) FROM {{eventos_limpos}}
UNION ALL SELECT 'faturamento_categoria', count(*) FROM {{faturamento_categoria}}
UNION ALL SELECT 'funil_conversao', count(*) FROM {{funil_conversao}}
UNION ALL SELECT 'abandono_cidade', count(*) FROM {{abandono_cidade}}
UNION ALL SELECT 'status_entregas', count(*) FROM {{status_entregas}}
