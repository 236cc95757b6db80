-- The three alerts with the smallest keys, and the number of all alerts.
SELECT *, count(*) OVER () AS total_alerts FROM {{alertas_carrinho}} ORDER BY rowkey LIMIT 3
