SELECT product_type_id,
    CASE WHEN product_type_id IS NULL THEN 'null_id'
         WHEN type_rows = 0 THEN 'unlisted'
         WHEN label_count > 1 THEN 'conflicting'
         WHEN type_rows > 1 THEN 'repeated'
         WHEN product_rows = 0 THEN 'unused' END AS finding,
    product_rows, type_rows, label_count
FROM (
    SELECT product_type_id,
        count(product_id) AS product_rows,
        count(*) - count(product_id) AS type_rows,
        count(DISTINCT product_type) AS label_count
    FROM (FROM products UNION ALL BY NAME FROM product_types)
    GROUP BY product_type_id
)
WHERE finding IS NOT NULL
