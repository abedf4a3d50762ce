SELECT product_id, product_name, product_type_id, price,
    count(*) FILTER (age = 2) AS expected_count,
    count(*) FILTER (age = 1) AS actual_count,
    CASE WHEN expected_count > actual_count THEN 'missing' ELSE 'unexpected' END AS difference
FROM (SELECT *, dense_rank() OVER (ORDER BY snapshot_date DESC) AS age FROM product_snapshots)
GROUP BY product_id, product_name, product_type_id, price
HAVING expected_count <> actual_count
