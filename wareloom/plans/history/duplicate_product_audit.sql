SELECT product_id, snapshot_date,
    count(*) AS row_count,
    count(DISTINCT (product_name, product_type_id, price)) AS variant_count,
    min(price) AS min_price,
    max(price) AS max_price
FROM product_snapshots
GROUP BY product_id, snapshot_date
HAVING count(*) > 1
