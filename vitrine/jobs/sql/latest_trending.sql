-- The five trend rows with the greatest keys.
SELECT (row_number() OVER (ORDER BY rowkey DESC))::INTEGER AS position, *
FROM {{trending_produtos}}
QUALIFY position <= 5
