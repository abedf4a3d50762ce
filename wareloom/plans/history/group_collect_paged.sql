SELECT product_id, (row_no - 1) // 10000 + 1 AS page_no, (row_count - 1) // 10000 + 1 AS page_count,
    list(struct_pack(snapshot_date, product_name, product_type_id, price) ORDER BY row_no) AS versions
FROM (
    SELECT *,
        count(*) OVER (PARTITION BY product_id) AS row_count,
        row_number() OVER (
            PARTITION BY product_id
            ORDER BY snapshot_date, product_name NULLS FIRST, product_type_id NULLS FIRST, price NULLS FIRST
        ) AS row_no
    FROM product_snapshots
)
GROUP BY ALL
