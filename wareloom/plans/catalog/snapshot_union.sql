SELECT product_id, product_name, product_type_id, price, source_file FROM $valid_snapshots
