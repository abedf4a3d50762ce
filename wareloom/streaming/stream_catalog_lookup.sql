SELECT product_id, product_name, price, product_type, snapshot_date
FROM $valid_snapshots JOIN $type_labels USING (product_type_id)
