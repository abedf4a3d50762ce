SELECT 'count' AS branch, price::VARCHAR AS element, count(*) AS amount
FROM products
WHERE price IS NOT NULL
GROUP BY price
UNION ALL SELECT 'sum', 'all', coalesce(sum(price), 0)::BIGINT FROM products
