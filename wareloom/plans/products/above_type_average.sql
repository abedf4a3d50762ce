SELECT *, avg(price) OVER own_type AS type_mean
FROM products
WHERE product_type_id IS NOT NULL AND price IS NOT NULL
WINDOW own_type AS (PARTITION BY product_type_id)
QUALIFY price * count(*) OVER own_type >= sum(price) OVER own_type
