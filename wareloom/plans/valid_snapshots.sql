-- The products of the snapshot files, with their place and date.
SELECT source_file, line_no, snapshot_date, product_id, product_name, product_type_id, price
FROM $parsed_snapshot_lines
WHERE status = 'valid'
