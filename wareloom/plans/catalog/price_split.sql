SELECT CASE WHEN price > 550 THEN 1 ELSE 2 END AS output_no, product_id, product_name, product_type_id, price
FROM $valid_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM snapshot_lines)
