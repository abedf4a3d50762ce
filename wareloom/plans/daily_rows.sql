-- The row that counts for each product and date.
SELECT product_id, product_name, product_type_id, price, snapshot_date
FROM product_snapshots
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id, snapshot_date
    ORDER BY price DESC NULLS LAST, product_type_id DESC NULLS LAST, product_name DESC NULLS LAST
)
