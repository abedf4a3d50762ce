SELECT product_type_id,
    (row_number() OVER (PARTITION BY product_type_id ORDER BY price DESC, product_id))::INTEGER AS place,
    product_id, product_name, price
FROM $newest_rows
WHERE price IS NOT NULL AND product_type_id IS NOT NULL
QUALIFY place <= 10
