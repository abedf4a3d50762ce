-- The row that counts on each product's latest date.
SELECT * FROM $daily_rows QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY product_id)
