-- The newest version of every product in the snapshot files.
SELECT DISTINCT ON (product_id) product_id, product_name, product_type_id, price
FROM $valid_snapshots
ORDER BY product_id, snapshot_date DESC, price DESC, product_type_id DESC, product_name DESC
