SELECT CASE WHEN price > 550 THEN 1 ELSE 2 END AS output_no, * EXCLUDE (arrived_at)
FROM product_snapshots
WHERE price IS NOT NULL
