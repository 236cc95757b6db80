-- The alerts under the key prefix of the user who has the most.
WITH alerts AS {{alertas_carrinho}}
SELECT *
FROM alerts
WHERE starts_with(rowkey, (SELECT user_id || '#' FROM alerts GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1))
