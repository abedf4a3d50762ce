SELECT product_id, coalesce(listings, []) AS base_rows, coalesce(versions, []) AS snapshot_rows
FROM (
    SELECT product_id,
        list(
            struct_pack(product_name, product_type_id, price)
            ORDER BY product_name NULLS FIRST, product_type_id NULLS FIRST, price NULLS FIRST
        ) AS listings
    FROM products
    GROUP BY product_id
)
FULL JOIN $version_lists USING (product_id)
