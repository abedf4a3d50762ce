SELECT snapshot_date, product_type_id, count(*) AS row_count, coalesce(sum(price), 0)::BIGINT AS total_price
FROM product_snapshots
GROUP BY snapshot_date, product_type_id
