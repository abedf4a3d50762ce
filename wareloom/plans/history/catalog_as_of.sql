SELECT DISTINCT ON (product_id) product_id, product_name, product_type_id, price, snapshot_date
FROM product_snapshots
WHERE snapshot_date <= DATE '2024-12-30' AND arrived_at < TIMESTAMP '2024-12-31 00:00:00'
ORDER BY product_id, snapshot_date DESC, price DESC NULLS LAST, product_type_id DESC NULLS LAST,
    product_name DESC NULLS LAST
