SELECT snapshot_date,
    count(*) AS row_count,
    count(DISTINCT product_id) AS product_count,
    count(*) FILTER (product_name IS NULL OR product_type_id IS NULL OR price IS NULL) AS incomplete_rows,
    count(*) FILTER (arrived_at::DATE > snapshot_date) AS late_rows,
    min(arrived_at) AS first_arrival,
    max(arrived_at) AS last_arrival
FROM product_snapshots
GROUP BY snapshot_date
