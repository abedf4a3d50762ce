SELECT t.product_type_id, product_type, product_id, product_name, price
FROM product_types t JOIN products p ON t.product_type_id = p.product_type_id
