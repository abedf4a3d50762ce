SELECT product_name, count(*) AS row_count FROM product_snapshots GROUP BY product_name
