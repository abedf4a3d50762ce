SELECT product_id, price, price / nullif(avg(price) OVER (), 0) AS price_ratio, product_type
FROM products
LEFT JOIN (
    SELECT product_type_id, any_value(product_type) AS product_type
    FROM product_types
    GROUP BY product_type_id
    HAVING count(DISTINCT product_type) = 1
) USING (product_type_id)
