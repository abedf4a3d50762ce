SELECT product_type_id, product_id, product_name, price, product_type
FROM $valid_types JOIN $valid_products USING (product_type_id)
