SELECT concat_ws(',', product_id, product_name, price, product_type) AS line
FROM $valid_types JOIN $valid_products USING (product_type_id)
