SELECT product_id, lhs, rhs
FROM (SELECT product_id, struct_pack(product_name, product_type_id, price) AS lhs FROM products)
FULL JOIN (
    SELECT product_id, struct_pack(snapshot_date, product_name, product_type_id, price) AS rhs FROM product_snapshots
) USING (product_id)
