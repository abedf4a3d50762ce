SELECT DISTINCT ON (product_id) product_id, product_name, product_type_id, price, snapshot_date,
    CASE WHEN product_id NOT IN (SELECT product_id FROM product_snapshots) THEN 'kept'
         WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'inserted' ELSE 'replaced' END AS outcome
FROM (FROM products UNION ALL BY NAME FROM product_snapshots)
ORDER BY product_id, snapshot_date DESC NULLS LAST, price DESC NULLS LAST, product_type_id DESC NULLS LAST,
    product_name DESC NULLS LAST
