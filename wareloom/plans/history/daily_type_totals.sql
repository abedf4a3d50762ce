WITH grid AS (
    SELECT product_type_id, unnest((SELECT list(DISTINCT snapshot_date) FROM product_snapshots)) AS snapshot_date
    FROM (SELECT DISTINCT product_type_id FROM product_types WHERE product_type_id IS NOT NULL)
)
SELECT product_type_id, snapshot_date,
    count(product_id) AS product_count,
    coalesce(sum(price), 0)::BIGINT AS total_price,
    total_price - lag(total_price) OVER (PARTITION BY product_type_id ORDER BY snapshot_date) AS total_change
FROM grid LEFT JOIN $daily_rows USING (product_type_id, snapshot_date)
GROUP BY product_type_id, snapshot_date
