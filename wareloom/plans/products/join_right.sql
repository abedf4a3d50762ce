SELECT p.*, product_type FROM product_types t RIGHT JOIN products p ON t.product_type_id = p.product_type_id
