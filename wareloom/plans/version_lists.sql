-- Each product's snapshot rows as one sorted list.
SELECT product_id,
    list(
        struct_pack(snapshot_date, product_name, product_type_id, price)
        ORDER BY snapshot_date, product_name NULLS FIRST, product_type_id NULLS FIRST, price NULLS FIRST
    ) AS versions
FROM product_snapshots
GROUP BY product_id
