SELECT product_id, product_name, price, product_type FROM $valid_products JOIN $type_labels USING (product_type_id)
