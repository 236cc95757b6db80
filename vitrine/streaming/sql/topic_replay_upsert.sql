-- The alerts of the topic's second half, overlaid with those of its first three quarters.
WITH placed AS (
    SELECT *, (min(offset_no) OVER part + max(offset_no) OVER part) // 2 AS middle, max(offset_no) OVER part AS highest
    FROM topic_messages
    WINDOW part AS (PARTITION BY partition_no)
),
joined_late AS (
    WITH topic_messages AS (SELECT * FROM placed WHERE offset_no >= middle)
    SELECT rowkey, cidade, itens_adicionados, valor_carrinho FROM {{alertas_carrinho}}
),
replayed AS (
    WITH topic_messages AS (SELECT * FROM placed WHERE offset_no <= (middle + highest) // 2)
    SELECT rowkey, cidade, itens_adicionados, valor_carrinho FROM {{alertas_carrinho}}
)
SELECT *, CASE WHEN rowkey IN (SELECT rowkey FROM joined_late) THEN 'replaced' ELSE 'inserted' END AS outcome
FROM replayed
UNION ALL
SELECT *, 'kept' FROM joined_late ANTI JOIN replayed USING (rowkey)
