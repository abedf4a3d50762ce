SELECT product_id, product_name, price, product_type
FROM $valid_types RIGHT JOIN $valid_products USING (product_type_id)
